"""Strongly connected components: vertices that reach each other along directed edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.degree import vertex_ids
from graphloom.operators.graph import SpreadEdges
from graphloom.session import cut_lineage, cut_lineage_counting, discard

#: Trimming goes on as long as it takes away this share of the edges.
WORTH_TRIMMING = 0.1

#: Every so many rounds, labels also jump along labels, for the sake of long ways.
ROUNDS_PER_JUMP = 4


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for both ends of all edges ``(src, dst)``.

    ``component`` is the smallest vertex that both reaches ``id`` and is reached
    from it, which is ``id`` itself if no other vertex does.

    Every vertex learns the first one, in some order, that reaches it and the
    first one that it reaches.  Where these are the same the component is settled.
    Vertices that differ in them cannot share a component, so the edges between
    them go, and the rest starts again: each time on a small part of the edges.

    The order begins with the vertices that have most edges both in and out.
    They mostly lie in the largest components, whose members then seldom change
    their minds.  Later orders are random, so no chain of components is settled
    one by one.
    """
    remaining, n = cut_lineage_counting(
        edges.where("src != dst").select("src", "dst").distinct(), F.lit(True), "component-edges"
    )
    settled, attempt = [], 0
    while True:
        remaining, n = _trimmed(remaining, n)
        if not n:
            break
        order = _ordered(remaining, attempt)
        of = lambda end: order.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"))
        numbered = remaining.join(of("src"), "src").join(of("dst"), "dst")
        numbered = cut_lineage(numbered.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")), "component-edges")
        found = order.join(_first_both_ways(numbered).withColumnRenamed("id", "number"), "number")
        found = cut_lineage(found.select("id", "above", "below"), "component-labels")
        members = found.where("above = below")
        names = cut_lineage(members.groupBy("above").agg(F.min("id").alias("component")), "component-names")
        settled.append(members.join(names, "above").select("id", "component"))
        labels = found.where("above != below").select("id", F.struct("above", "below").alias("label"))
        of = lambda end: labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label"))
        inside = remaining.join(of("src"), "src").join(of("dst"), "dst").where("src_label = dst_label")
        previous = remaining
        remaining, n = cut_lineage_counting(inside.select("src", "dst"), F.lit(True), "component-edges")
        discard(previous)
        discard(numbered)
        attempt += 1
    vertices = vertex_ids(edges)
    if not settled:
        return vertices.withColumn("component", F.col("id"))
    return vertices.join(reduce(DataFrame.union, settled), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _trimmed(edges: DataFrame, n: int) -> tuple[DataFrame, int]:
    """The edges without most of those that end where none begins, or begin where none ends."""
    while n:
        ends = edges.select(F.col("dst").alias("src")).distinct()
        starts = edges.select(F.col("src").alias("dst")).distinct()
        kept = edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst")
        previous, before = edges, n
        edges, n = cut_lineage_counting(kept, F.lit(True), "component-edges")
        discard(previous)
        if before - n < WORTH_TRIMMING * before:
            break
    return edges, n


def _ordered(edges: DataFrame, attempt: int) -> DataFrame:
    """``(id, number)``: the vertices numbered in the order of this attempt."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))))
    out = F.sum("out").cast("double")
    ways = ends.groupBy("id").agg((out * (F.count(F.lit(1)) - out)).alias("ways"))
    by = [F.xxhash64("id", F.lit(attempt)), F.col("id")]
    ordered = ways.orderBy(*by) if attempt else ways.orderBy(F.desc("ways"), *by)
    return cut_lineage(ordered.select("id", F.monotonically_increasing_id().alias("number")), "component-order")


def _first_both_ways(pairs: DataFrame) -> DataFrame:
    """``(id, above, below)``: the smallest vertex that reaches ``id``, and that it reaches.

    Only vertices that learnt something new tell their neighbours.
    """
    ways = F.array(
        F.struct("src", "dst", F.lit(True).alias("forward")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("forward")),
    )
    spread = SpreadEdges.build(pairs.select(F.inline(ways)), persist=True, carry=("forward",))
    own, new = F.col("id"), F.lit(True)
    start = spread.sources.select("id", "n_salt", own.alias("above"), own.alias("below"), new.alias("new_above"), new.alias("new_below"))
    try:
        state, changed = cut_lineage_counting(start, F.lit(True), "strong-components")
        rounds = 0
        while changed:
            rounds += 1
            news = _told(spread, state)
            if rounds % ROUNDS_PER_JUMP == 0:
                news = news.union(_further(state, "above")).union(_further(state, "below"))
            previous = state
            state, changed = cut_lineage_counting(_updated(previous, news), F.col("new_above") | F.col("new_below"), "strong-components")
            discard(previous)
    finally:
        spread.unpersist()
    return state.select("id", "above", "below")


def _told(spread: SpreadEdges, state: DataFrame) -> DataFrame:
    """``(id, above, below)`` as heard from neighbours with news."""
    news = lambda end: F.when(F.col(f"new_{end}"), F.col(end)).alias(end)
    sent = spread.join_sources(state.where("new_above or new_below").select("id", "n_salt", news("above"), news("below")), hash_on_values=True)
    along = F.when(F.col("forward"), F.col("above"))
    against = F.when(~F.col("forward"), F.col("below"))
    return sent.select(F.col("dst").alias("id"), along.alias("above"), against.alias("below")).where("above is not null or below is not null")


def _further(state: DataFrame, end: str) -> DataFrame:
    """What reaches the vertex that reaches me reaches me too: halves the way left to go."""
    apart = state.where(F.col(end) != F.col("id"))
    labels = apart.select(F.col("id").alias("label"), F.col(end).alias("further"))
    known = lambda name: (F.col("further") if name == end else F.lit(None).cast("long")).alias(name)
    return apart.select("id", F.col(end).alias("label")).join(labels, "label").select("id", known("above"), known("below"))


def _updated(state: DataFrame, news: DataFrame) -> DataFrame:
    first = news.groupBy("id").agg(F.min("above").alias("heard_above"), F.min("below").alias("heard_below"))
    least = lambda end: F.least(end, f"heard_{end}").alias(end)
    new = lambda end: F.coalesce(F.col(f"heard_{end}") < F.col(end), F.lit(False)).alias(f"new_{end}")
    return state.join(first, "id", "left").select("id", "n_salt", least("above"), least("below"), new("above"), new("below"))
