"""The Parquet tables this library works on, read with fixed column schemas.

Reading with a declared schema means a table whose files drifted fails loudly
instead of silently changing types, and Spark does not have to infer anything.
Each reader takes the folder that holds the tables; Catalyst prunes the
columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLLOWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("follower_id", T.LongType()),
        T.StructField("followed_at", T.TimestampType()),
    ]
)
FOLLOW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
WEIGHTED_EDGES = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
EMPLOYEES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dno", T.IntegerType()),
        T.StructField("address", T.StringType()),
    ]
)
DEPARTMENTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dno", T.IntegerType()),
    ]
)
MEASUREMENTS = T.StructType(
    [
        T.StructField("measure_key", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)
POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)
CENTROIDS = T.StructType(
    [
        T.StructField("centroid_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "follows": FOLLOWS,
    "follow_lines": FOLLOW_LINES,
    "weighted_edges": WEIGHTED_EDGES,
    "accounts": ACCOUNTS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "measurements": MEASUREMENTS,
    "points": POINTS,
    "centroids": CENTROIDS,
    "events": EVENTS,
    "signed_edges": WEIGHTED_EDGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def follow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_lines")


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weighted_edges")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centroids")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def signed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signed_edges")
