"""Nearest-centroid assignment and k-means refinement for 2-D points.

Points are ``(point_id, x, y)``; rows with a NULL coordinate are left out and
repeated rows each count.  Centroids are ``(centroid_id, x, y)``.  Distance
is squared Euclidean, ties go to the lower centroid id.

The centroid set is small next to the points, but its size is checked, not
assumed: up to ``CENTROIDS_PER_BLOCK`` centroids travel as one broadcast
array and every point is scored against it in a narrow, shuffle-free map.
Larger sets are cut into hash blocks of about half that size, which are
never broadcast as a whole: each distinct point is copied once per block
id, joined to its block by an ordinary equi-join (adaptive execution
broadcasts only what is small at run time and splits large partitions),
scored against that block's array, and the per-block winners are reduced
with ``min``.  No centroid-per-point row is materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, discard

CENTROIDS_PER_BLOCK = 50_000


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _scored(centroid_array: Column) -> Column:
    """``array<struct<distance, centroid_id>>`` of the current row's point."""
    return F.transform(
        centroid_array,
        lambda c: F.struct(
            (
                (F.col("x") - c["x"]) * (F.col("x") - c["x"])
                + (F.col("y") - c["y"]) * (F.col("y") - c["y"])
            ).alias("distance"),
            c["centroid_id"].alias("centroid_id"),
        ),
    )


def _blocks(centroids: DataFrame, n_blocks: int) -> DataFrame:
    """``(_block, _cents)``: centroids packed into ``n_blocks`` arrays."""
    block = (
        F.lit(0)
        if n_blocks == 1
        else F.pmod(F.xxhash64("centroid_id"), F.lit(n_blocks)).cast("int")
    )
    return centroids.groupBy(block.alias("_block")).agg(
        F.collect_list(F.struct("centroid_id", "x", "y")).alias("_cents")
    )


def _block_count(centroids: DataFrame) -> int:
    """0 without centroids, 1 up to the block size, else twice the minimum
    number of blocks, so that hash packing leaves blocks about half full."""
    n = centroids.count()
    if n == 0:
        return 0
    if n <= CENTROIDS_PER_BLOCK:
        return 1
    return 2 * math.ceil(n / CENTROIDS_PER_BLOCK)


def _per_block(points: DataFrame, centroids: DataFrame, n_blocks: int) -> DataFrame:
    """Each point row once per block, next to that block's centroid array."""
    fanned = points.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return fanned.join(_blocks(centroids, n_blocks), "_block")


def _distinct_points(points: DataFrame) -> DataFrame:
    """``(point_id, x, y, copies)``: equal rows are copies."""
    return points.groupBy("point_id", "x", "y").agg(F.count(F.lit(1)).alias("copies"))


def _repeat_copies(df: DataFrame) -> DataFrame:
    """Expand ``copies`` back into that many identical rows."""
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop("_copy", "copies")


def centroid_distances(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(point_id, distances)``: every centroid's ``(distance, centroid_id)``,
    nearest first, per usable point row."""
    pts = usable_points(points).select("point_id", "x", "y")
    n_blocks = _block_count(centroids)
    if n_blocks == 0:
        schema = "point_id bigint, distances array<struct<distance:double,centroid_id:int>>"
        return points.sparkSession.createDataFrame([], schema)
    if n_blocks == 1:
        blocks = F.broadcast(_blocks(centroids, 1))
        return pts.join(blocks, how="inner").select(
            "point_id", F.array_sort(_scored(F.col("_cents"))).alias("distances")
        )
    scored = _per_block(_distinct_points(pts), centroids, n_blocks).select(
        "point_id", "x", "y", "copies", F.explode(_scored(F.col("_cents"))).alias("d")
    )
    merged = scored.groupBy("point_id", "x", "y", "copies").agg(
        F.array_sort(F.collect_list("d")).alias("distances")
    )
    return _repeat_copies(merged).select("point_id", "distances")


def _assign_rows(
    pts: DataFrame, centroids: DataFrame, n_blocks: int | None = None
) -> DataFrame | None:
    """``(point_id, x, y, centroid_id, distance)`` per point row, or ``None``."""
    if n_blocks is None:
        n_blocks = _block_count(centroids)
    if n_blocks == 0:
        return None
    if n_blocks == 1:
        blocks = F.broadcast(_blocks(centroids, 1))
        best = F.array_min(_scored(F.col("_cents")))
        return pts.join(blocks, how="inner").select(
            "point_id",
            "x",
            "y",
            best["centroid_id"].alias("centroid_id"),
            best["distance"].alias("distance"),
        )
    per_block = _per_block(_distinct_points(pts), centroids, n_blocks).select(
        "point_id", "x", "y", "copies", F.array_min(_scored(F.col("_cents"))).alias("b")
    )
    best = per_block.groupBy("point_id", "x", "y", "copies").agg(F.min("b").alias("b"))
    return _repeat_copies(
        best.select(
            "point_id",
            "x",
            "y",
            "copies",
            F.col("b.centroid_id").alias("centroid_id"),
            F.col("b.distance").alias("distance"),
        )
    )


def assign(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(point_id, centroid_id, distance)``: the nearest centroid per point row."""
    rows = _assign_rows(usable_points(points).select("point_id", "x", "y"), centroids)
    if rows is None:
        schema = "point_id bigint, centroid_id int, distance double"
        return points.sparkSession.createDataFrame([], schema)
    return rows.select("point_id", "centroid_id", "distance")


def train(points: DataFrame, centroids: DataFrame, rounds: int = 10) -> DataFrame:
    """``(centroid_id, x, y, num_points)`` after ``rounds`` of k-means.

    Each round assigns every point to its nearest centroid, then moves each
    centroid to the mean of its points; a centroid with no points stays.
    ``num_points`` counts the assignment of the last round.  The centroid
    table is checkpointed each round so the plan stays flat.
    """
    pts = usable_points(points).select("point_id", "x", "y")
    current = cut_lineage(
        centroids.select("centroid_id", "x", "y", F.lit(0).cast("bigint").alias("num_points"))
    )
    n_blocks = _block_count(current)
    for _ in range(rounds):
        rows = _assign_rows(pts, current.select("centroid_id", "x", "y"), n_blocks)
        if rows is None:
            break
        means = rows.groupBy("centroid_id").agg(
            F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n")
        )
        previous = current
        current = cut_lineage(
            current.join(means, "centroid_id", "left").select(
                "centroid_id",
                F.coalesce("mx", "x").alias("x"),
                F.coalesce("my", "y").alias("y"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("num_points"),
            )
        )
        discard(previous)
    return current
