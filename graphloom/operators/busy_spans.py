"""The span of time in which most rows of a key fall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage

HOUR = 3_600


def busiest_spans(rows: DataFrame, key: str, time: str, span_seconds: int, block_seconds: int = HOUR) -> DataFrame:
    """``(key, total, most, start)``: per key, the span that holds most of its rows.

    ``time`` is a timestamp, and a span runs from one row's time up to, but not
    including, ``span_seconds`` later.  Of spans with equally many rows the
    earliest counts.  Rows without key or time are left out.

    As a span's start moves on, a row enters the span when the start is less than
    ``span_seconds`` before it, and leaves it once the start has passed it.  So the
    rows in a span are a running total of those changes.  A key's changes are cut
    into blocks of time for that: a task finds the best start within a block, and
    what came before the block is a running total over one row per block.  A key
    with very many rows, even within one span, is thus counted by many tasks.

    The rows are read once.  The result is written, so using it again does not
    count again.
    """
    present = F.col(key).isNotNull() & F.col(time).isNotNull()
    at_once = (
        rows.where(present)
        .groupBy(F.col(key).alias("key"), F.unix_micros(time).alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    changes = F.array(
        F.struct((F.col("at") - span_seconds * 1_000_000).alias("at"), F.col("n").alias("change")),
        F.struct(F.col("at"), (-F.col("n")).alias("change")),
    )
    moves = at_once.select("key", F.inline(changes)).withColumn("block", F.floor(F.col("at") / (block_seconds * 1_000_000)))

    within = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("change").over(within), F.lit(0).cast("long"))
    # A span starts where a row is about to leave.
    leaves = F.col("change") < 0
    blocks = (
        moves.withColumn("inside", inside)
        .groupBy("key", "block")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.when(leaves, -F.col("change"))).alias("n"),
            F.max(F.when(leaves, F.struct("inside", (-F.col("at")).alias("back")))).alias("best"),
        )
    )

    earlier_blocks = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier_blocks), F.lit(0).cast("long"))
    best = F.max(F.when(F.col("best").isNotNull(), F.struct((F.col("carried") + F.col("best.inside")).alias("held"), F.col("best.back"))))
    spans = blocks.withColumn("carried", carried).groupBy("key").agg(F.sum("n").alias("total"), best.alias("best"))
    return cut_lineage(
        spans.select(F.col("key").alias(key), "total", F.col("best.held").alias("most"), F.timestamp_micros(-F.col("best.back")).alias("start")),
        "busiest-spans",
    )
