"""The cheapest links that keep a weighted graph as connected as it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.exchange import until_stable
from graphloom.session import cut_lineage, cut_lineage_counting, discard


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` of the chosen links, the lower end as ``src``.

    ``links`` is ``(src, dst, weight)`` in either direction; missing ends,
    self-loops and weights that are no finite number are left out.  Of parallel
    links the lightest counts; on equal weight the one with the lower ``src``,
    then the lower ``dst``, is lighter, so the result is unique.

    In every round each group of connected vertices, at first each vertex,
    chooses its lightest link to another group, and groups so linked become
    one.  That at least halves their number, and of several links between two
    groups only the lightest is carried on.
    """
    weight = F.col("weight").cast("double")
    # Adding zero turns -0.0 into 0.0.
    between = links.where((F.col("src") != F.col("dst")) & ~F.isnan(weight) & (F.abs(weight) < float("inf"))).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        F.struct((weight + 0.0).alias("weight"), F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).alias("link"),
    )
    between, n = cut_lineage_counting(_lightest(between), F.lit(True), "group-links")
    chosen = []
    while n:
        ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
        offers = between.select(F.inline(ends), "link")
        best = cut_lineage(offers.groupBy("id").agg(F.min(F.struct("link", "other")).alias("best")), "lightest-links")
        chosen.append(best.select("best.link.*"))
        groups = _joined_groups(best.select("id", F.col("best.other").alias("to")))
        label = lambda end: groups.select(F.col("id").alias(end), F.col("to").alias(f"{end}_group"))
        relabelled = between.join(label("a"), "a").join(label("b"), "b").where("a_group != b_group")
        outside = relabelled.select(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b"), "link")
        previous = between
        between, n = cut_lineage_counting(_lightest(outside), F.lit(True), "group-links")
        discard(previous)
        discard(groups)
    if not chosen:
        return between.select("link.src", "link.dst", "link.weight")
    # Both groups may have chosen the same link.
    return reduce(DataFrame.union, chosen).distinct().select("src", "dst", "weight")


def _lightest(between: DataFrame) -> DataFrame:
    return between.groupBy("a", "b").agg(F.min("link").alias("link"))


def _joined_groups(pointers: DataFrame) -> DataFrame:
    """``(id, to)``: the group that each group becomes part of.

    Following the pointers ends where two groups point at each other; the lower
    of them is the new group.  Each round doubles the length of the steps.
    """
    back = pointers.select(F.col("id").alias("to"), F.col("to").alias("back"))
    is_root = (F.col("back") == F.col("id")) & (F.col("id") < F.col("to"))
    start = pointers.join(back, "to").select("id", F.when(is_root, F.col("id")).otherwise(F.col("to")).alias("to"))
    further = lambda steps: steps.join(steps.select(F.col("id").alias("to"), F.col("to").alias("next")), "to").select("id", F.col("next").alias("to"))
    return until_stable(start, further, "joined-groups")
