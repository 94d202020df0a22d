"""Bounded samples for fitting models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` different ids of ``rows``: those that hash lowest.

    The choice depends on the ids alone, so reruns agree, and no partition
    passes on more than ``size`` of them.
    """
    return rows.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(size)
