"""Nearest vectors, against comparing every query with everything."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import vantage_search

SCHEMA = "vec_id long, embedding array<float>, score string, shard int, rank string"


def _rows(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def _product(a, b):
    """Summed in order; ``sum`` would compensate for rounding."""
    return reduce(float.__add__, (a * b).tolist(), 0.0)


def _expected(vectors, every, k):
    usable = {
        i: np.array(v, dtype=np.float32).astype(float)
        for i, v in enumerate(vectors)
        if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    }
    result = {}
    for q in usable:
        if q % every == 0:
            others = [(-_product(usable[q], v), i) for i, v in usable.items() if i != q]
            result[q] = [(i, -s) for s, i in sorted(others)[:k]]
    return result


def _found(df):
    result = {}
    for row in df.orderBy("query_id", "rank").collect():
        result.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(result[row.query_id])
    return result


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(vantage_search, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vantage_search, "SHARD_QUERIES", 20)
    monkeypatch.setattr(vantage_search, "SAMPLE", 50)
    monkeypatch.setattr(vantage_search, "_LEAF", 10)


def test_full_reach_is_exact(spark, small_shards):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(300, 8)) * rng.uniform(0.1, 9, size=(300, 1))]
    vectors += [vectors[3]] * 150 + [vectors[5] * 2] * 3  # copies, more than a shard takes
    vectors += [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8, [1e-20] * 8]
    found = vantage_search.nearest_vectors(_rows(spark, vectors), F.col("vec_id") % 5 == 0, k=7, reach=1.0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert _found(found) == _expected(vectors, 5, 7)


def test_default_reach_finds_nine_of_ten_in_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(vantage_search, "SHARD_VECTORS", 500)
    monkeypatch.setattr(vantage_search, "_LEAF", 50)
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors = vectors.astype(np.float32)
    found = _found(vantage_search.nearest_vectors(_rows(spark, vectors), F.col("vec_id") % 20 == 0))
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -9
    true = np.argsort(-scores, axis=1)[:, :20]
    hits = [len({i for i, _ in found[q * 20]} & set(near.tolist())) for q, near in enumerate(true)]
    assert np.mean(hits) / 20 >= 0.9
    assert all(len(f) == 20 for f in found.values())


def test_few_vectors_and_none(spark):
    vectors = [[1.0, 2.0], [2.0, 1.0], [-1.0, 0.5]]
    search = lambda rows: vantage_search.nearest_vectors(rows, F.col("vec_id") % 2 == 0)
    assert _found(search(_rows(spark, vectors))) == _expected(vectors, 2, 20)
    assert _found(search(_rows(spark, vectors[:1]))) == {}
    assert search(_rows(spark, vectors).limit(0)).count() == 0
    assert search(_rows(spark, [None, [0.0]])).count() == 0
