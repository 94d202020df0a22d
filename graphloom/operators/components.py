"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, cut_lineage_hashed, discard


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked vertex with the smallest vertex it can reach.

    Returns ``(node, component)`` with one row per vertex that has a link to
    another vertex; ``component`` is the smallest vertex of its component, the
    vertex itself included.  Links with a NULL end and self-links are ignored,
    so a vertex without any other link has no row.

    Each round turns every neighbourhood into a star around its smallest
    member, first over the larger neighbours and then over the smaller ones, so
    the number of rounds grows with the logarithm of the longest path.  Every
    step is an aggregate with map-side combining, written to the shared
    folder, and a join of written tables, which adaptive execution splits when
    one vertex holds a large share of the links.  Nothing but a count and a
    checksum per round reaches Spark's driver.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    edges, state = cut_lineage_hashed(edges, "components")
    while state[0]:
        moved, moves = _point_at_smallest_neighbour(edges)
        linked = cut_lineage(moved, "component-links")
        lowered, lowest = _point_at_smallest_below(linked)
        previous = edges
        edges, new_state = cut_lineage_hashed(lowered, "components")
        for superseded in (previous, moves, linked, lowest):
            discard(superseded)
        if new_state == state:
            break
        state = new_state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _point_at_smallest_neighbour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every vertex, link its larger neighbours to its smallest neighbour.

    Returns the links, and the written table that they are computed from.
    """
    both_ways = edges.select("low", "high").union(edges.select("high", "low")).toDF("node", "other")
    nearest = both_ways.groupBy("node").agg(F.min("other").alias("other"))
    moves = cut_lineage(nearest.where("other < node"), "component-moves")
    moved = edges.join(moves, F.col("low") == F.col("node"), "left").select("high", F.coalesce("other", "low").alias("low"))
    return moved.distinct(), moves


def _point_at_smallest_below(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every vertex, link it and its smaller neighbours to the smallest of them.

    Returns the links, and the written table that they are computed from.
    """
    lowest = cut_lineage(edges.groupBy("high").agg(F.min("low").alias("root")), "component-roots")
    rest = edges.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), "root")
    return lowest.union(rest).toDF("high", "low").distinct(), lowest
