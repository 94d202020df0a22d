"""Edge lists from the landing tables.

A follow row says account ``follower_id`` follows account ``id``; the edge
runs follower -> followed, so the follower is the source.  Rows with a
missing endpoint are not edges.  Repeats and self-loops are kept: each
delivered follow counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_edges(follows: DataFrame) -> DataFrame:
    """``(src, dst)`` for every follow row with both endpoints present."""
    return follows.where(
        F.col("id").isNotNull() & F.col("follower_id").isNotNull()
    ).select(F.col("follower_id").alias("src"), F.col("id").alias("dst"))


def weighted_graph_edges(weighted: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` for every row with a target and a weight."""
    return weighted.where(
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("weight").isNotNull()
    ).select("src", "dst", "weight")
