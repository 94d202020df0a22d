"""Exact medians per key, however many values a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, discard

#: Different values of one key that a single task may put in order.
VALUES_PER_TASK = 1_000_000

#: Parts into which the values of a key are cut while they are too many.  Two of
#: them can hold the middle, so it takes more than that to get anywhere.
PARTS = 256


def exact_medians(counted: DataFrame, values_per_task: int = VALUES_PER_TASK, parts: int = PARTS) -> DataFrame:
    """``(key, median)``: the middle value per key, or the mean of the middle two.

    ``counted`` is ``(key, value, n)``: every different value of a key, a finite
    double, and how often it occurs.

    While some key has too many values for one task, approximate quantiles cut
    the values of each key into parts.  The sizes of the parts tell which one
    holds the middle, and only its values are kept.  The quantiles need not be
    exact for that: they only decide how evenly the values are cut.
    """
    n = F.sum("n")
    middle = counted.groupBy("key").agg(F.floor((n + 1) / 2).alias("lower"), (F.floor(n / 2) + 1).alias("upper"))
    left = cut_lineage(counted.join(middle, "key").select("key", "value", "n", "lower", "upper"), "median-values")
    while (_most_values(left) or 0) > values_per_task:
        previous = left
        left = cut_lineage(_around_the_middle(previous, parts), "median-values")
        discard(previous)
    upto = F.sum("n").over(Window.partitionBy("key").orderBy("value"))
    ordered = left.withColumn("upto", upto).where("upto >= lower and upto - n < upper")
    return ordered.groupBy("key").agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def _most_values(left: DataFrame) -> int | None:
    return left.groupBy("key").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]


def _around_the_middle(left: DataFrame, parts: int) -> DataFrame:
    """The values in the parts that hold the middle, their ranks counted anew."""
    at = [i / parts for i in range(1, parts)]
    cuts = cut_lineage(left.groupBy("key").agg(F.percentile_approx("value", at, 10 * parts).alias("cuts")), "median-cuts")
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    dealt = left.join(cuts, "key").withColumn("part", part).drop("cuts")
    sizes = dealt.groupBy("key", "part").agg(F.sum("n").alias("size"), F.first("lower").alias("lower"), F.first("upper").alias("upper"))
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("part"))
    holding = sizes.withColumn("upto", upto).where("upto >= lower and upto - size < upper")
    before = F.min(F.col("upto") - F.col("size")).over(Window.partitionBy("key"))
    holding = cut_lineage(holding.select("key", "part", before.alias("before")), "median-parts")
    return dealt.join(holding, ["key", "part"]).select(
        "key", "value", "n", (F.col("lower") - F.col("before")).alias("lower"), (F.col("upper") - F.col("before")).alias("upper")
    )
