"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.arrow_text import map_texts
from graphloom.operators.components import connected_components
from graphloom.session import cut_lineage

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42

#: Hamming distances of every fingerprint to these references make up its row
#: of the distance table.
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i, seed=SEED) for i in range(16)], dtype=np.uint64)

#: Buckets above this size are compared tile by tile, each in a task of its own.
TILE = 4096


def fingerprint(text: str) -> int:
    """The 64-bit SimHash of a text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Every run of ``SHINGLE_WORDS`` words is hashed, repeats
    included; a shorter text is one shingle.  A bit is set if it is set in over
    half of the hashes.  A text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + SHINGLE_WORDS]), SEED) for i in range(n)), dtype="<u8", count=n
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row's whole text, the 64 bits as a signed long."""

    def start():
        return lambda texts: [np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, id_col, text_col, "fingerprint long", start)


def _bucket_masks(most_bits: int) -> list[int]:
    """Bit masks such that fingerprints within ``most_bits`` agree under at least one.

    The 64 bits are cut into ``most_bits + 2`` blocks.  Differences can touch
    all but two of them, so some pair of blocks is equal.
    """
    edges = np.linspace(0, 64, most_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``most_bits``.

    ``prints`` has distinct values in column ``fingerprint``.  Fingerprints meet
    in buckets of equal blocks of bits.  Within a bucket their distances to the
    pivots are compared first: a pair whose distances to any pivot differ by
    more than ``most_bits`` cannot be near, and only the others are compared
    themselves.

    A bucket returns no more links than it has members: enough to connect what
    is near, directly or through others.  So dense groups of copies do not
    multiply.  A bucket of more than ``TILE`` members is cut into chunks, and
    each pair of chunks is compared on its own.
    """
    buckets = prints.select(
        "fingerprint",
        F.explode(
            F.array(
                *(
                    F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))
                    for i, mask in enumerate(_bucket_masks(most_bits))
                )
            )
        ).alias("bucket"),
    )
    large = cut_lineage(
        buckets.groupBy("bucket").count().where(F.col("count") > TILE).select(
            "bucket", F.ceil(F.col("count") / TILE).cast("int").alias("chunks")
        ),
        "large-buckets",
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.coalesce(F.col("chunks"), F.lit(1)) - 1),
        lambda other: F.coalesce(F.xxhash64(F.least(other, chunk), F.greatest(other, chunk)), F.lit(0)),
    )
    placed = buckets.join(large, "bucket", "left").select("bucket", F.explode(tiles).alias("tile"), "fingerprint")
    ordered = placed.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "fingerprint")
    return ordered.mapInArrow(lambda batches: _links_of_buckets(batches, most_bits), "a long, b long")


def _links_of_buckets(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Walk through sorted rows ``(bucket, tile, fingerprint)`` bucket by bucket."""
    held = np.empty((3, 0), dtype=np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        # The last bucket may go on in the next batch.
        starts = _bucket_starts(held)
        if len(starts) > 1:
            yield _links(held[:, : starts[-1]], most_bits)
            held = held[:, starts[-1] :]
    if held.shape[1]:
        yield _links(held, most_bits)


def _bucket_starts(rows: np.ndarray) -> np.ndarray:
    changed = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def _links(rows: np.ndarray, most_bits: int) -> pa.RecordBatch:
    starts = _bucket_starts(rows)
    sizes = np.diff(np.append(starts, rows.shape[1]))
    prints = rows[2].view(np.uint64)
    shared = np.repeat(sizes > 1, sizes)
    table = np.zeros((len(PIVOTS), len(prints)), dtype=np.int8)
    table[:, shared] = np.bitwise_count(prints[shared] ^ PIVOTS[:, None])
    found = []
    # Pairs are by far the most frequent buckets: all of them at once.
    first = starts[sizes == 2]
    possible = first[(np.abs(table[:, first] - table[:, first + 1]) <= most_bits).all(axis=0)]
    near = possible[np.bitwise_count(prints[possible] ^ prints[possible + 1]) <= most_bits]
    found.append(np.stack([prints[near], prints[near + 1]]))
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found.append(_forest(prints[start : start + size], table[:, start : start + size], most_bits))
    a, b = np.concatenate(found, axis=1).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _forest(prints: np.ndarray, table: np.ndarray, most_bits: int) -> np.ndarray:
    """Links from each fingerprint to the first one of its near group in the bucket."""
    unseen = np.arange(len(prints))
    links = []
    while len(unseen):
        root, waiting = unseen[0], [unseen[0]]
        unseen = unseen[1:]
        while waiting and len(unseen):
            at = waiting.pop()
            possible = np.ones(len(unseen), dtype=bool)
            for distances in table:
                possible &= np.abs(distances[unseen] - distances[at]) <= most_bits
            near = np.flatnonzero(possible)
            near = near[np.bitwise_count(prints[unseen[near]] ^ prints[at]) <= most_bits]
            waiting.extend(unseen[near])
            links.extend((prints[root], prints[other]) for other in unseen[near])
            unseen = np.delete(unseen, near)
    return np.array(links, dtype=np.uint64).reshape(-1, 2).T


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = MOST_BITS
) -> DataFrame:
    """Group documents whose fingerprints are near, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` for every row:
    ``component_id`` is the smallest id that can be reached over links of at
    most ``most_bits`` differing bits, the row itself included.  NULL texts
    count as empty; texts without words have fingerprint 0 and link like any
    other.  A component without any id has a NULL ``component_id``.

    Copies collapse to one fingerprint before anything is compared, so their
    number does not matter.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = cut_lineage(near_links(distinct.select("fingerprint"), most_bits), "near-links")
    grouped = distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = cut_lineage(grouped, "grouped-fingerprints")
    names = cut_lineage(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    named = cut_lineage(grouped.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = MOST_BITS
) -> DataFrame:
    """The rows of ``docs``, columns unchanged, with the smallest id of each near group.

    Rows without an id always stay.  Rows that share an id go only if none of
    them stands for its group, so no group is lost.
    """
    groups = near_groups(docs, id_col, text_col, most_bits)
    ids = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"))
    return docs.join(ids.where("not kept").select(F.col("doc_id").alias(id_col)), id_col, "left_anti")
