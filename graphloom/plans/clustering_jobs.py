"""Nearest-centroid analyses of ``points`` against ``centroids``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.operators import clustering
from graphloom.session import input_key, job_dir
from graphloom.sources import sinks, tables

ASSIGN_SQL = """
SELECT point_id, min({'d': d, 'c': centroid_id}).c AS centroid_id, min({'d': d, 'c': centroid_id}).d AS distance
FROM (SELECT p.r, p.point_id, c.centroid_id,
             (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d
      FROM (SELECT row_number() OVER () AS r, * FROM points WHERE x IS NOT NULL AND y IS NOT NULL) p,
           centroids c)
GROUP BY r, point_id
"""

DISTANCES_SQL = """
SELECT point_id, list_sort(list({'distance': d, 'centroid_id': centroid_id})) AS distances
FROM (SELECT p.r, p.point_id, c.centroid_id,
             (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d
      FROM (SELECT row_number() OVER () AS r, * FROM points WHERE x IS NOT NULL AND y IS NOT NULL) p,
           centroids c)
GROUP BY r, point_id
"""


def nearest_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid and squared distance per usable point row."""
    return clustering.assign(tables.points(spark, data_dir), tables.centroids(spark, data_dir))


def centroid_distance_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point row, the distances to all centroids, nearest first."""
    return clustering.centroid_distances(
        tables.points(spark, data_dir), tables.centroids(spark, data_dir)
    )


def nearest_centroids_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read both inputs with their schemas, assign, write comma-separated text."""
    out = out_dir or job_dir(spark, "kmeans_assign", input_key(data_dir))
    sinks.write_delimited(nearest_centroids(spark, data_dir), out, sep=",")
    return sinks.read_delimited_output(
        spark, out, "point_id bigint, centroid_id int, distance double", ","
    )


def trained_centroids(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Centroids after ``rounds`` of assignment and per-cluster means."""
    return clustering.train(
        tables.points(spark, data_dir), tables.centroids(spark, data_dir), rounds
    )
