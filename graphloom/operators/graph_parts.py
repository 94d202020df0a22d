"""Undirected links in packed parts, for rounds in which all vertices tell their neighbours something.

Each vertex belongs to one part.  The links between two parts are one row on
either side, and both rows list the vertices concerned in ascending order.  So
what one part tells another needs neither vertex ids nor a row per link: it
goes out once per vertex and part, in that order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Links of the input per part; a task unpacks one part at a time.
LINKS_PER_PART = 1_000_000

#: Links that are packed together on their way to the parts.
LINKS_PER_PACK = 1_000_000

_DEALT = "part int, own binary, theirs binary, weight binary"

#: ``own`` and ``theirs`` are the ends of the links between ``part`` and
#: ``other``: places among the vertices of ``part``, and among those that
#: ``other`` tells about.  ``told`` are the vertices that ``part`` tells
#: ``other`` about.  Only the row of a part with itself has ``ids`` and ``degrees``.
_PARTS = "part int, other int, own binary, theirs binary, weight binary, told binary, ids binary, degrees binary"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; first all their lowest bytes, then the next."""
    values = values.astype(np.uint64, copy=False)
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return struct.pack("<BQ", width, len(values)) + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes) -> np.ndarray:
    width, n = struct.unpack_from("<BQ", data)
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(data[9:], n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def packed_rising(values: np.ndarray) -> bytes:
    """As :func:`packed`, for numbers in ascending order: the steps between them."""
    return packed(np.diff(values.astype(np.int64, copy=False).view(np.uint64), prepend=np.uint64(0)))


def unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def in_parts(links: DataFrame, n: int) -> DataFrame:
    """Lay out about ``n`` links ``(src, dst, weight)``; release the result after use.

    Direction does not matter and of repeated links one counts.  A link from a
    vertex to itself adds its weight to the degree once.
    """
    parts = -(-n // LINKS_PER_PART) or 1
    dealt = links.select("src", "dst", "weight").mapInArrow(_dealt(parts), _DEALT)
    laid_out = dealt.repartition(parts, "part").groupBy("part").applyInArrow(_laid_out(parts), _PARTS)
    return laid_out.repartition(parts, "part").persist()


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    mixed = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def _stretches(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each key of a sorted array and where it stands."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[start]), slice(start, end)


def _dealt(parts: int):
    """Send each link to the parts of both its ends, many links in a row."""

    def packs(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst, weight = (pa.Table.from_batches(batches)[c].to_numpy() for c in ("src", "dst", "weight"))
        back = src != dst
        own, theirs = np.concatenate([src, dst[back]]), np.concatenate([dst, src[back]])
        weight = np.concatenate([weight, weight[back]])
        part = _part_of(own, parts)
        order = np.lexsort((own, part))
        part, own, theirs, weight = part[order], own[order], theirs[order], weight[order]
        rows = [(p, packed_rising(own[at]), packed(theirs[at].view(np.uint64)), packed(weight[at])) for p, at in _stretches(part)]
        yield _batch(rows, ["part", "own", "theirs", "weight"], 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= LINKS_PER_PACK:
                yield from packs(waiting)
                waiting, n = [], 0
        if n:
            yield from packs(waiting)

    return run


def _batch(rows: list[tuple], names: list[str], numbers: int) -> pa.RecordBatch:
    """Rows whose first ``numbers`` columns are part numbers and the others packed."""
    columns = zip(*rows)
    return pa.record_batch([pa.array(c, pa.int32() if k < numbers else pa.binary()) for k, c in enumerate(columns)], names)


def _laid_out(parts: int):
    def run(key: tuple, dealt: pa.Table) -> pa.Table:
        part = key[0].as_py()
        own = np.concatenate([unpacked_rising(x) for x in dealt["own"].to_pylist()])
        theirs = np.concatenate([unpacked(x) for x in dealt["theirs"].to_pylist()])
        weight = np.concatenate([unpacked(x) for x in dealt["weight"].to_pylist()])
        home = _part_of(theirs, parts)
        order = np.lexsort((theirs, own, home))
        own, theirs, weight, home = own[order], theirs[order], weight[order], home[order]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (theirs[1:] != theirs[:-1])
        own, theirs, weight, home = own[new], theirs[new], weight[new], home[new]
        ids, own = np.unique(own, return_inverse=True)
        degrees = packed(np.bincount(own, weight))
        rows = []
        for other, at in _stretches(home):
            if other != part:
                places = np.unique(theirs[at], return_inverse=True)[1]
                rows.append((part, other, packed_rising(own[at]), packed(places), packed(weight[at]), packed_rising(np.unique(own[at])), None, None))
        # A part tells itself about all its vertices, linked to one another or not.
        at = home == part
        places, every = np.searchsorted(ids, theirs[at]), np.arange(len(ids))
        rows.append((part, part, packed_rising(own[at]), packed(places), packed(weight[at]), packed_rising(every), packed_rising(ids), degrees))
        return pa.Table.from_batches([_batch(rows, ["part", "other", "own", "theirs", "weight", "told", "ids", "degrees"], 2)])

    return run
