"""Items that often occur together, such as accounts that many followers have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, cut_lineage_counting, discard


def frequent_sets(rows: DataFrame, minimum: int) -> DataFrame:
    """``(items, baskets)``: all sets of two or more items that enough baskets hold.

    ``rows`` is ``(basket, item)``, both integers and never NULL; repeated rows
    count once.  ``minimum`` is the least number of baskets, 1 or more.  Items
    are in ascending order.  Beware of low minimums: every set contains two to
    the power of its size smaller ones, and all of them are listed.

    Sets grow by one item a round.  Only items in at least ``minimum`` rows
    matter, and what a basket holds of them is put in order, rarest first.  A
    round looks at each set found so far with what is left behind it in the
    baskets.  Baskets with the same rest are one row with a count.  That keeps the
    rows of frequent items few, because hardly anything comes behind them.
    """
    if minimum < 1:
        raise ValueError("minimum must be 1 or more")
    left = cut_lineage(_frequent_parts(rows, minimum), "basket-rests")
    levels = []
    while True:
        grown, n_sets = cut_lineage_counting(_next_items(left, minimum), F.lit(True), "grown-sets")
        levels.append(grown.select("held", F.inline("next")))
        if not n_sets:
            break
        previous, left = left, cut_lineage(_rests(left, grown), "basket-rests")
        discard(previous)
    discard(left)
    found = reduce(DataFrame.union, levels).where(F.size("held") > 0)
    return found.select(F.array_sort(F.concat("held", F.array("item"))).alias("items"), F.col("n").alias("baskets"))


def _frequent_parts(rows: DataFrame, minimum: int) -> DataFrame:
    """``(held, rest, n)``: the frequent items of baskets, with an empty set before them."""
    n_rows = F.count(F.lit(1)).alias("n_rows")
    frequent = cut_lineage(rows.groupBy("item").agg(n_rows).where(F.col("n_rows") >= minimum), "frequent-items")
    in_order = F.sort_array(F.collect_set(F.struct("n_rows", "item")))
    baskets = rows.join(frequent, "item").groupBy("basket").agg(F.transform(in_order, lambda i: i["item"]).alias("rest"))
    return (
        baskets.where(F.size("rest") > 1)
        .groupBy(F.array().cast("array<bigint>").alias("held"), F.col("rest").cast("array<bigint>").alias("rest"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _next_items(left: DataFrame, minimum: int) -> DataFrame:
    """``(held, next)``: the items by which each set can grow, with the new set's count."""
    counts = left.select("held", F.explode("rest").alias("item"), "n").groupBy("held", "item").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= minimum).groupBy("held").agg(F.collect_list(F.struct("item", "n")).alias("next"))


def _rests(left: DataFrame, grown: DataFrame) -> DataFrame:
    """What is left in the baskets behind each of the grown sets."""
    # An item that is too rare beside a set is too rare beside every larger one.
    rest = F.array_intersect("rest", F.col("next.item")).alias("rest")
    each = left.join(grown, "held").select("held", rest, "n").select("held", "rest", "n", F.posexplode("rest").alias("at", "item"))
    return (
        each.where(F.col("at") + 1 < F.size("rest"))
        .groupBy(
            F.concat("held", F.array("item")).alias("held"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("n").alias("n"))
    )
