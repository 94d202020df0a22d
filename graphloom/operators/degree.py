"""Degree statistics of a directed edge list ``(src, dst)``.

Everything here is one or two hash aggregations.  Spark computes them
partially on the map side before the shuffle, so a follower that owns a third
of all edges collapses to one row per input partition before it is shuffled:
the hot key never reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows() -> Column:
    return F.count(F.lit(1))


def out_degree(edges: DataFrame) -> DataFrame:
    """``(id, degree)``: edges per source, repeats and self-loops included.

    Vertices without an out-edge have no row.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(_rows().alias("degree"))


def degree_histogram(edges: DataFrame) -> DataFrame:
    """``(degree, num_users)``: how many sources have each out-degree."""
    return (
        out_degree(edges)
        .groupBy("degree")
        .agg(_rows().alias("num_users"))
    )


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """``(degree, num_users)``: how many targets have each in-degree.

    The same two-level aggregation as :func:`degree_histogram` on reversed
    edges; a celebrity target collapses in the partial aggregation.
    """
    return degree_histogram(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def count_distinct_sources(edges: DataFrame) -> DataFrame:
    """One row ``n``: the number of distinct sources (0 without edges)."""
    return edges.agg(F.count_distinct("src").alias("n"))


def approx_distinct_sources(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``n``: a HyperLogLog++ estimate of the distinct sources.

    Sketches are built per partition and merged, so the estimate does not
    depend on how the input is split; its relative standard deviation is
    ``rsd`` (0.01 keeps the error well inside 5%).
    """
    return edges.agg(
        F.coalesce(F.approx_count_distinct("src", rsd), F.lit(0))
        .cast("bigint")
        .alias("n")
    )


def vertex_ids(edges: DataFrame) -> DataFrame:
    """``(id)``: every distinct endpoint of an edge."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def top_sources(edges: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` sources with the highest out-degree, ties to the lower id.

    Planned as TakeOrderedAndProject: every partition keeps its own best
    ``k`` and only those reach the final merge.
    """
    return (
        out_degree(edges)
        .orderBy(F.col("degree").desc(), F.col("id").asc())
        .limit(k)
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row of counts describing the graph.

    Edges are first reduced to distinct ``(src, dst)`` pairs with their
    multiplicity; each pair then reports once for its source and once for its
    target, so per-vertex in and out counts come from one aggregation and the
    totals from a second, global one.  No joins, and both aggregations combine
    partially before they shuffle.
    """
    pairs = edges.groupBy("src", "dst").agg(_rows().alias("mult"))
    zero = F.lit(0).cast("bigint")
    per_end = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("v"),
                    F.col("mult").alias("out_edges"),
                    zero.alias("in_edges"),
                    F.lit(1).cast("bigint").alias("pairs"),
                    F.when(F.col("src") == F.col("dst"), F.col("mult"))
                    .otherwise(zero)
                    .alias("loops"),
                ),
                F.struct(
                    F.col("dst").alias("v"),
                    zero.alias("out_edges"),
                    F.col("mult").alias("in_edges"),
                    zero.alias("pairs"),
                    zero.alias("loops"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_vertex = per_end.groupBy("v").agg(
        F.sum("out_edges").alias("out_edges"),
        F.sum("in_edges").alias("in_edges"),
        F.sum("pairs").alias("pairs"),
        F.sum("loops").alias("loops"),
    )
    return per_vertex.agg(
        _zero_if_null(F.sum("out_edges")).alias("edges"),
        _rows().alias("vertices"),
        F.count_if(F.col("out_edges") > 0).alias("sources"),
        F.count_if(F.col("out_edges") == 0).alias("sinks"),
        F.count_if(F.col("in_edges") == 0).alias("unfollowed"),
        _zero_if_null(F.sum("out_edges") - F.sum("pairs")).alias("repeated_edges"),
        _zero_if_null(F.sum("loops")).alias("self_loops"),
        _zero_if_null(F.max("out_edges")).alias("max_out_degree"),
    )
