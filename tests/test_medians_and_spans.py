"""Exact medians and busiest spans against plain Python, with keys split over tasks."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from graphloom.operators import busy_spans
from graphloom.operators.busy_spans import busiest_spans
from graphloom.operators.medians import exact_medians

START = dt.datetime(2024, 3, 30, 22)


@pytest.mark.parametrize("values_per_task,parts", [(1_000, 256), (20, 8), (3, 4)])
def test_medians_whatever_the_parts(spark, values_per_task, parts):
    rng = random.Random(4)
    held = {
        1: [rng.gauss(0, 1e6) for _ in range(200)],
        2: [5.0] * 90 + [float(i) for i in range(89)],
        3: [-1.5],
        4: [1.0, 2.0],
        5: [0.0] * 10 + [7.0] * 10,
        6: [rng.choice([1e-300, -1e300, 3.0, 4.0]) for _ in range(31)],
    }
    rows = [(key, value, values.count(value)) for key, values in held.items() for value in set(values)]
    counted = spark.createDataFrame(rows, "key int, value double, n long")
    found = {r["key"]: r["median"] for r in exact_medians(counted, values_per_task, parts).collect()}
    assert found == {key: statistics.median(values) for key, values in held.items()}


def test_no_values_have_no_median(spark):
    assert exact_medians(spark.createDataFrame([], "key int, value double, n long")).isEmpty()


@pytest.mark.parametrize("block_seconds", [1, 7, 10**6])
def test_busiest_spans_whatever_the_blocks(spark, block_seconds):
    rng = random.Random(9)
    span = dt.timedelta(seconds=10)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(seconds=rng.randrange(90))) for _ in range(150)]
    # Exactly one span apart, so never in the same one.
    rows += [(8, START), (8, START + span), (9, None), (10, START), (10, START + span - dt.timedelta(microseconds=1))]
    want = []
    for key in {k for k, t in rows if k is not None and t is not None}:
        times = sorted(t for k, t in rows if k == key and t is not None)
        most, start = max(((sum(s <= t < s + span for t in times), s) for s in times), key=lambda x: (x[0], START - x[1]))
        want.append((key, len(times), most, start))
    found = busiest_spans(spark.createDataFrame(rows, "id long, at timestamp"), "id", "at", 10, block_seconds)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_rows_with_key_and_time_have_no_spans(spark):
    rows = spark.createDataFrame([(None, START), (1, None), (None, None)], "id long, at timestamp")
    assert busiest_spans(rows, "id", "at", 10).collect() == []


def test_busiest_spans_read_the_rows_once(spark, monkeypatch):
    monkeypatch.setattr(busy_spans, "cut_lineage", lambda frame, name: frame)
    rows = spark.range(30).selectExpr("id % 3 as id", "timestamp_seconds(id) as at")
    plan = busiest_spans(rows, "id", "at", 10)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1
