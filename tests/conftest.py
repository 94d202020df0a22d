"""Shared fixtures: one local Spark session and the supplied table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "follows",
    "follow_lines",
    "weighted_edges",
    "accounts",
    "employees",
    "departments",
    "measurements",
    "points",
    "centroids",
    "events",
    "signed_edges",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("graphloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=9):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(_row_value(v), digits) for v in r))
    return sorted(out, key=repr)


def _row_value(v):
    if hasattr(v, "asDict"):
        return tuple(_row_value(x) for x in v)
    if isinstance(v, list):
        return [_row_value(x) for x in v]
    return v


def rows_of_duck(con, sql, digits=9):
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(_norm(_duck_value(v), digits) for v in r))
    return sorted(out, key=repr)


def _duck_value(v):
    if isinstance(v, dict):
        return tuple(_duck_value(x) for x in v.values())
    if isinstance(v, list):
        return [_duck_value(x) for x in v]
    return v


def assert_same_rows(df, con, sql, digits=9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
