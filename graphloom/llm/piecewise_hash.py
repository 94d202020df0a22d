"""Document fingerprints by context-triggered piecewise hashing."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from graphloom.llm.arrow_text import record_batch, text_slices
from graphloom.session import cut_lineage

#: A text is cut into about this many chunks, or half as many.
CHUNKS = 64
_SYMBOLS = string.ascii_letters + string.digits + "+-"

#: How often a chunk that recurs in a text gets a character of its own at most.
#: Further repeats are merged with their neighbours into chunks of full length.
_REPEATS = CHUNKS

#: A chunk is cut after this many times the expected length, for repetitive
#: texts in which no boundary may occur.
_LONGEST = 8

#: One odd 32-bit number per byte value, and the factor of the rolling hash.
_BYTE_VALUES = np.array([zlib.crc32(bytes([b, 17])) | 1 for b in range(256)], dtype=np.uint32)
_FACTOR = 0x9E3779B1


def _rolling(raw: np.ndarray) -> np.ndarray:
    """Hash of the last eight bytes at each position (of fewer at the start)."""
    h = _BYTE_VALUES[raw]
    for step in (1, 2, 4):
        h[step:] += h[:-step] * np.uint32(pow(_FACTOR, step, 1 << 32))
    return h


def _signature(raw: bytes, ends: np.ndarray, level: int) -> str:
    """One character per chunk; further repeats of frequent chunks share characters."""
    longest = _LONGEST << level
    edges = np.append(ends + 1, len(raw)) if not len(ends) or ends[-1] < len(raw) - 1 else ends + 1
    if (np.diff(edges, prepend=0) > longest).any():
        starts = [0, *edges[:-1]]
        edges = np.concatenate([np.append(np.arange(a + longest, b, longest), b) for a, b in zip(starts, edges)])
    edges = edges.tolist()
    chunks = [zlib.crc32(raw[start:end]) for start, end in zip([0, *edges], edges)]
    if len(chunks) - len(set(chunks)) >= _REPEATS:
        edges = _merged_repeats(edges, chunks, longest)
        chunks = [zlib.crc32(raw[start:end]) for start, end in zip([0, *edges], edges)]
    return "".join([_SYMBOLS[chunk >> 26] for chunk in chunks])


def _merged_repeats(edges: list[int], chunks: list[int], longest: int) -> list[int]:
    """The ends of the chunks after merging neighbours that are further repeats.

    Merged chunks have at most ``longest`` bytes.  So the signature shows all of
    a repetitive text, and how long it is, but stays short.
    """
    seen: dict[int, int] = {}
    merged: list[int] = []
    begin, is_open = 0, False
    for start, end, chunk in zip([0, *edges], edges, chunks):
        seen[chunk] = seen.get(chunk, 0) + 1
        repeated = seen[chunk] > _REPEATS
        if repeated and is_open and end - begin <= longest:
            merged[-1] = end
        else:
            merged.append(end)
            begin = start
        is_open = repeated
    return merged


def fingerprint(text: str) -> str:
    """``level:signature:coarser signature`` of a whole text.

    A chunk ends where the upper ``level`` bits of a rolling hash of the last
    eight bytes are zero, so chunks have about ``2**level`` bytes and an edit
    only changes the chunks it touches.  The level follows from the length of
    the text.  The second signature belongs to the next level, so that texts of
    neighbouring levels can be compared.  An empty text gives ``0::``.
    """
    raw = text.encode()
    if not raw:
        return "0::"
    level = ((len(raw) - 1) // CHUNKS).bit_length()
    rolling = _rolling(np.frombuffer(raw, dtype=np.uint8))
    ends = np.flatnonzero(rolling <= 0xFFFFFFFF >> level)
    coarse = ends[rolling[ends] <= 0xFFFFFFFF >> (level + 1)]
    return f"{level}:{_signature(raw, ends, level)}:{_signature(raw, coarse, level + 1)}"


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Signatures of the same level are compared by edit distance, relative to the
    longer one; the better of two comparisons counts.  Levels that differ by
    more than one have nothing in common to compare and give 0.
    """
    level_a, fine_a, coarse_a = (F.split_part(a, F.lit(":"), F.lit(i)) for i in (1, 2, 3))
    level_b, fine_b, coarse_b = (F.split_part(b, F.lit(":"), F.lit(i)) for i in (1, 2, 3))
    step = level_b.cast("int") - level_a.cast("int")

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y))

    return (
        F.when(a == b, 1.0)
        .when((fine_a == "") | (fine_b == ""), 0.0)
        .when(step == 0, F.greatest(alike(fine_a, fine_b), alike(coarse_a, coarse_b)))
        .when(step == 1, alike(coarse_a, fine_b))
        .when(step == -1, alike(fine_a, coarse_b))
        .otherwise(0.0)
    )


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with the next text.

    Documents follow each other in descending order of id, NULL last, and the
    first follows the last.  The edited copy has the last third of its
    characters replaced by the beginning of the next document.  Returns one row
    per document: ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``; the last two are the
    likeness to the edited copy and to the next document.  This shows how well
    the fingerprints tell an edited text from another one.  NULL texts count as
    empty; a single document follows itself.

    Texts are sorted over range partitions, once.  Only the last document of
    each partition lacks its successor, the first one of the next partition;
    these few rows are written with their texts and joined afterwards.
    """
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .repartitionByRange(F.desc_nulls_last("doc_id"))
        .sortWithinPartitions(F.desc_nulls_last("doc_id"), "text")
    )
    doc_id = ordered.schema["doc_id"]
    compared = StructType(
        [
            StructField("doc_id", doc_id.dataType),
            *StructType.fromDDL(
                "n_chars long, fingerprint string, edited_sha256 string, edited_fingerprint string, next_fingerprint string"
            ),
        ]
    )
    with_ends = StructType([*compared, *StructType.fromDDL("part int, first_text string, last_text string")])

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, None
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                new = (doc, text, fingerprint(text))
                if held:
                    rows.append([*_compare(*held, *new[1:]), part, first, None])
                    first = None
                else:
                    first = text
                held = new
            if rows:
                yield record_batch(list(zip(*rows)), with_ends)
        if held:
            doc, text, print_ = held
            yield record_batch([[v] for v in (doc, len(text), print_, None, None, None, part, first, text)], with_ends)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield record_batch([[v] for v in _compare(*row)], compared)

    rows = cut_lineage(ordered.mapInArrow(inside, with_ends), "fingerprints-by-range")
    firsts = rows.where("first_text is not null").select(
        "part", F.col("first_text").alias("next_text"), F.col("fingerprint").alias("next_print")
    )
    everyone = Window.orderBy("part")  # one row per partition
    order = firsts.select(
        "part",
        F.coalesce(
            F.lead("part").over(everyone),
            F.min("part").over(everyone.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("next_part"),
    )
    ends = (
        rows.where("last_text is not null")
        .join(order, "part")
        .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
        .select("doc_id", "last_text", "fingerprint", "next_text", "next_print")
    )
    complete = rows.where("last_text is null").select(*compared.names).unionByName(ends.mapInArrow(between, compared))
    return complete.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def _compare(doc_id: object, text: str, print_: str, next_text: str, next_print: str) -> list:
    copy = edited(text, next_text)
    return [doc_id, len(text), print_, hashlib.sha256(copy.encode()).hexdigest(), fingerprint(copy), next_print]
