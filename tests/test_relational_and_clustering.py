"""Joins, co-grouping, aggregates and nearest-centroid assignment."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from graphloom.operators import clustering
from graphloom.plans import clustering_jobs, staff_jobs
from graphloom.sources import tables


@pytest.fixture(scope="module")
def staff(spark):
    emp = spark.createDataFrame(
        [("Okafor", 1, "4 Mill Lane"), ("Lindqvist", 2, "77 Harbour Rd"), ("Marchetti", 1, "9 Orchard Way"),
         ("Null Dept", None, "nowhere"), ("Lost", 9, "x")],
        "name string, dno int, address string",
    )
    dep = spark.createDataFrame([("Optics", 1), ("Acoustics", 2), ("Acoustics2", 2), ("Nobody", None)], "name string, dno int")
    return emp, dep


def test_cogroup_plan_matches_tables(spark, sf001):
    got = staff_jobs.employees_and_departments_by_number(spark, sf001)
    emp = tables.employees(spark, sf001).where("dno IS NOT NULL")
    sizes = {r["dno"]: r["n"] for r in emp.groupBy("dno").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in got.collect():
        assert len(r["employees"]) == sizes.get(r["dno"], 0)


def test_assign_small_case_with_tie(spark):
    pts = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 10.0, 0.0), (4, 10.0, 2.0), (5, 5.0, 1.0), (6, None, 1.0)],
        "point_id bigint, x double, y double",
    )
    cents = spark.createDataFrame([(0, 0.0, 1.0), (1, 10.0, 1.0)], "centroid_id int, x double, y double")
    got = {r["point_id"]: (r["centroid_id"], r["distance"]) for r in clustering.assign(pts, cents).collect()}
    assert got == {1: (0, 1.0), 2: (0, 1.0), 3: (1, 1.0), 4: (1, 1.0), 5: (0, 25.0)}
    lists = {r["point_id"]: [tuple(x) for x in r["distances"]] for r in clustering.centroid_distances(pts, cents).collect()}
    assert lists[5] == [(25.0, 0), (25.0, 1)] and lists[3] == [(1.0, 1), (101.0, 0)]


def test_blocked_assignment_equals_single_block(spark, sf001, monkeypatch):
    pts = tables.points(spark, sf001)
    cents = tables.centroids(spark, sf001)
    single = sorted(clustering.assign(pts, cents).collect())
    lists = sorted(clustering.centroid_distances(pts, cents).collect())
    monkeypatch.setattr(clustering, "CENTROIDS_PER_BLOCK", 5)
    assert sorted(clustering.assign(pts, cents).collect()) == single
    assert sorted(clustering.centroid_distances(pts, cents).collect()) == lists


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_train_matches_plain_python(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    pts = [(r["x"], r["y"]) for r in tables.points(spark, data_dir).collect() if r["x"] is not None and r["y"] is not None]
    cents = {r["centroid_id"]: (r["x"], r["y"]) for r in tables.centroids(spark, data_dir).collect()}
    counts = {}
    for _ in range(3):
        groups = {c: [] for c in cents}
        for x, y in pts:
            best = min(cents, key=lambda c: ((x - cents[c][0]) ** 2 + (y - cents[c][1]) ** 2, c))
            groups[best].append((x, y))
        counts = {c: len(g) for c, g in groups.items()}
        cents = {
            c: (math.fsum(p[0] for p in g) / len(g), math.fsum(p[1] for p in g) / len(g)) if g else cents[c]
            for c, g in groups.items()
        }
    got = {r["centroid_id"]: r for r in clustering_jobs.trained_centroids(spark, data_dir, rounds=3).collect()}
    assert sum(r["num_points"] for r in got.values()) == len(pts)
    for c, (x, y) in cents.items():
        assert got[c]["x"] == pytest.approx(x, rel=1e-9, abs=1e-9)
        assert got[c]["y"] == pytest.approx(y, rel=1e-9, abs=1e-9)
        assert got[c]["num_points"] == counts[c]
