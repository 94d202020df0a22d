"""Passes over whole texts in Arrow batches, for work that Spark's own
expressions cannot state."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts are handled in slices of about this many bytes, so that memory stays
#: bounded whatever the number of rows in an Arrow batch; one text is never cut.
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts sum to about ``limit`` bytes."""
    for batch in batches:
        yield from row_slices(batch, pc.binary_length(batch.column(column)), limit)


def row_slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose sizes sum to about ``limit``."""
    slot = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(slot)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    fields: str,
    start: Callable[[], Callable[[list[str]], list]],
) -> DataFrame:
    """One row ``(doc_id, *fields)`` per document, computed from its whole text.

    ``start`` runs once per task and returns the function that turns a list of
    texts into one list or Arrow array per field.  A NULL text counts as empty.
    Only the two named columns are read, so other columns cannot clash with
    the new ones.
    """
    added = StructType.fromDDL(fields)
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = StructType([chosen.schema[0], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in text_slices(batches, "text"):
            texts = pc.fill_null(part.column(1), "").to_pylist()
            yield record_batch([part.column(0), *compute(texts)], schema)

    return chosen.mapInArrow(run, schema)


def record_batch(columns: list, schema: StructType) -> pa.RecordBatch:
    """An Arrow batch of the columns, in the types that Spark expects."""
    target = to_arrow_schema(schema)
    arrays = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for c, f in zip(columns, target, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=target.names)


def list_array(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    """Lists of the given lengths over one flat array, without Python numbers."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
