"""Joining each row with the latest earlier row of another kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.columns import wall_clock_micros
from graphloom.session import cut_lineage

DAY = 86_400


def latest_before(
    rows: DataFrame, others: DataFrame, key: str, time: str, value: str, block_seconds: int = DAY
) -> DataFrame:
    """Add ``other_time`` and ``other_value``: the last of ``others`` before each row.

    ``others`` has the columns ``key``, ``time`` and ``value``.  Only rows of
    the same key count whose time is strictly less; of those at the same time
    the highest value wins.  Both columns are NULL where there is none.  Times
    are timestamps without time zone; rows without key or time are left out.

    A key's rows are cut into blocks of time, so that a key with very many of
    them is sorted by many tasks.  What a block cannot see, the last one before
    it, comes from one row per key and earlier block.
    """
    micros = wall_clock_micros(time)
    block = F.floor(micros / (block_seconds * 1_000_000)).alias("block")
    found = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    present = F.col(key).isNotNull() & F.col(time).isNotNull()
    asking = rows.where(present).select(F.col(key).alias("key"), micros.alias("at"), block, F.struct(*rows.columns).alias("row"))
    offered = others.where(present).select(F.col(key).alias("key"), micros.alias("at"), block, found.alias("other"))
    mixed = asking.unionByName(offered, allowMissingColumns=True)

    blocks = mixed.groupBy("key", "block").agg(F.max("other").alias("last"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut_lineage(blocks.select("key", "block", F.max("last").over(earlier).alias("carried")), "carried-over")

    before = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = mixed.withColumn("seen", F.max("other").over(before)).where("row is not null")
    best = F.coalesce("seen", "carried")
    return seen.join(carried, ["key", "block"]).select(
        "row.*", best["time"].alias("other_time"), best["value"].alias("other_value")
    )
