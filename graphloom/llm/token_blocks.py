"""Token ids on disk in patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids.  Its smallest id is subtracted from all of
them and the differences are packed at a width that fits most of them.  What
does not fit keeps its lower bits in place; position and upper bits stand in a
list of exceptions.

The blocks of about ``ROW_TOKENS`` ids of whole documents form one row of a
Parquet table, with the documents' ids and token counts and the byte at which
each block starts.  Spark writes the rows in order of document id.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from graphloom.llm.arrow_text import record_batch, text_slices
from graphloom.llm.byte_bpe import text_encoder
from graphloom.llm.word_pieces import character_classes

BLOCK = 8192
ROW_TOKENS = 1 << 17

#: Share of a block's ids that the packed width must fit.
FITTING = 0.95

_HEADER = struct.Struct("<IIHB")  # smallest id, ids, exceptions, width


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """Where each of 32 values of ``width`` bits lies in ``width`` 32-bit words."""
    for value in range(32):
        yield value, *divmod(value * width, 32)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids, at least one."""
    least = ids.min()
    rest = (ids - least).astype(np.uint32)
    bits = np.frexp(rest.astype(np.float64))[1]
    width = int(np.quantile(bits, FITTING, method="higher"))
    odd = np.flatnonzero(bits > width).astype("<u2")
    lanes = np.zeros((32, -(-len(ids) // 32)), dtype=np.uint32)
    lanes.reshape(-1)[: len(ids)] = rest & np.uint32((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), dtype="<u4")
    for value, word, shift in _lanes(width) if width else ():
        words[word] |= lanes[value] << np.uint32(shift)
        if shift + width > 32:
            words[word + 1] |= lanes[value] >> np.uint32(32 - shift)
    upper = (rest[odd].astype(np.uint64) >> np.uint64(width)).astype("<u4")
    return b"".join(
        [_HEADER.pack(least, len(ids), len(odd), width), words.tobytes(), odd.tobytes(), upper.tobytes()]
    )


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``start``."""
    least, count, exceptions, width = _HEADER.unpack_from(data, start)
    columns, at = -(-count // 32), start + _HEADER.size
    words = np.frombuffer(data, "<u4", width * columns, at).reshape(width, columns)
    lanes, mask = np.zeros((32, columns), dtype=np.uint32), np.uint32((1 << width) - 1)
    for value, word, shift in _lanes(width) if width else ():
        lanes[value] = words[word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[value] |= words[word + 1] << np.uint32(32 - shift)
    ids = (lanes & mask).reshape(-1)[:count]
    at += words.nbytes
    odd = np.frombuffer(data, "<u2", exceptions, at)
    ids[odd] |= np.frombuffer(data, "<u4", exceptions, at + odd.nbytes) << np.uint32(width)
    return ids + np.uint32(least)


def write_token_blocks(
    docs: DataFrame, vocabulary: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to a new folder.

    Documents are laid out in ascending order of id, NULL first and repeated
    ids together, over as many files as the shuffle has partitions.  A NULL
    text counts as empty and so has the end id only.  ``path`` is for Spark to
    write, on any file system.
    """
    classes = character_classes()
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = StructType(
        [
            *StructType.fromDDL("part int, first_token long"),
            StructField("doc_ids", ArrayType(ordered.schema["doc_id"].dataType)),
            *StructType.fromDDL("n_tokens array<int>, block_starts array<int>, blocks binary"),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(vocabulary, classes), np.array([end_id], dtype="<u4").tobytes()
        part, written, doc_ids, texts, waiting = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            counts = [len(text) // 4 for text in texts]
            return record_batch([[part], [written], [doc_ids], [counts], [starts], [b"".join(blocks)]], schema)

        for batch in text_slices(batches, "text"):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                texts.append(encode(text or "") + end)
                waiting += len(texts[-1]) // 4
                if waiting >= ROW_TOKENS:
                    yield row()
                    written, doc_ids, texts, waiting = written + waiting, [], [], 0
        if texts:
            yield row()

    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder back: ``(doc_id, start, n_tokens, token_ids)`` per document.

    ``start`` is the number of ids before the document over all files.
    ``token_ids`` are the document's ids, its end id included, as little-endian
    unsigned 32-bit integers in one binary value.
    """
    rows = spark.read.parquet(path)
    # One row per file that was written, so the window and the broadcast stay small.
    lengths = rows.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    placed = rows.join(F.broadcast(lengths.select("part", before.alias("before"))), "part").select(
        (F.col("before") + F.col("first_token")).alias("start"), "doc_ids", "n_tokens", "block_starts", "blocks"
    )
    schema = StructType(
        [
            StructField("doc_id", rows.schema["doc_ids"].dataType.elementType),
            *StructType.fromDDL("start long, n_tokens long, token_ids binary"),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, counts, starts, blocks = (column[i] for column in batch.columns)
                data = blocks.as_py()
                ids = np.concatenate([unpack_block(data, at) for at in starts.as_py()]).astype("<u4", copy=False)
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts, dtype=np.int64)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends)]
                yield record_batch([doc_ids.values, start.as_py() + ends - counts, counts, texts], schema)

    return placed.mapInArrow(run, schema)
