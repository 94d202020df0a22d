"""Graph algorithms on small hand-checked graphs and against plain Python."""

from __future__ import annotations

import collections
import shutil

import pytest
from pyspark.sql import functions as F

from graphloom.operators import degree, pagerank, traversal
from graphloom.operators.graph import adjacency_lists, chunked_adjacency_lists
from graphloom.plans import traversal_jobs

# The nine-edge example graph: a cycle 1 -> 3 -> 5 -> 1, a sink (6) and a
# vertex nobody follows (7).  Triples are (src, dst, weight).
SMALL = [(1, 2, 1.0), (1, 3, 4.0), (2, 3, 1.0), (2, 4, 5.0), (3, 4, 1.0),
         (3, 5, 2.0), (4, 6, 1.0), (5, 1, 1.0), (7, 3, 1.0)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "src bigint, dst bigint, weight double")


def as_dict(df, key="id", value="distance"):
    return {r[key]: r[value] for r in df.collect()}


def test_out_degree_and_lists(small):
    assert as_dict(degree.out_degree(small), value="degree") == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 7: 1}
    lists = as_dict(adjacency_lists(small), value="following")
    assert lists == {1: [2, 3], 2: [3, 4], 3: [4, 5], 4: [6], 5: [1], 7: [3]}
    hist = {r["degree"]: r["num_users"] for r in degree.degree_histogram(small).collect()}
    assert hist == {1: 3, 2: 3}


def test_bfs_small_graph(small):
    assert as_dict(traversal.bfs(small, [1])) == {1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3}


def test_relax_once_small_graph(small):
    got = as_dict(traversal.relax_once(small, [1]))
    assert got == {1: 0, 2: 1, 3: 1, 4: None, 5: None, 7: None}


def test_pagerank_small_graph(small):
    got = as_dict(pagerank.pagerank(small), value="rank")
    want = {1: 0.141499, 2: 0.084919, 3: 0.262676, 4: 0.172891, 5: 0.136801, 6: 0.172502, 7: 0.166667}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_bfs_chain_and_seeds(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 8)], "src bigint, dst bigint")
    got = as_dict(traversal.bfs(chain, [1]))
    assert got == {i: i - 1 for i in range(1, 7)}
    # two seeds: the nearer wins; a sink seed gets 0; an absent seed is ignored
    got = as_dict(traversal.bfs(chain, [1, 4, 8, 99]))
    assert got == {1: 0, 2: 1, 3: 2, 4: 0, 5: 1, 6: 2, 7: 3, 8: 0}


def test_bfs_spread_buckets_match(spark, sf001):
    """Splitting hot sources over salt buckets does not change the result."""
    edges = traversal_jobs.edges_of(spark, sf001)
    plain = sorted(traversal.bfs(edges).collect())
    salted = sorted(traversal.bfs(edges, targets_per_bucket=7).collect())
    assert plain == salted


def test_pagerank_spread_buckets_match(spark, sf0001):
    edges = traversal_jobs.edges_of(spark, sf0001)
    plain = as_dict(pagerank.pagerank(edges), value="rank")
    salted = as_dict(pagerank.pagerank(edges, targets_per_bucket=5), value="rank")
    assert plain.keys() == salted.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], rel=1e-12)


def bellman_ford(rows, source):
    best = {}
    for s, t, w in rows:
        best[(s, t)] = min(w, best.get((s, t), w))
    vertices = {s for s, _ in best} | {t for _, t in best}
    dist = {v: None for v in vertices}
    if source not in vertices:
        return dist
    dist[source] = 0.0
    for _ in range(len(vertices)):
        changed = False
        for (s, t), w in best.items():
            if dist[s] is not None and (dist[t] is None or dist[s] + w < dist[t]):
                dist[t] = dist[s] + w
                changed = True
        if not changed:
            break
    return dist


def test_chunked_lists_hold_every_edge(spark, sf0001):
    edges = traversal_jobs.edges_of(spark, sf0001)
    chunks = chunked_adjacency_lists(edges, max_chunk=16)
    per_source = chunks.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("following")).alias("d"))
    assert per_source.where(F.col("n") > F.ceil(F.col("d") / 16)).isEmpty()
    flat = collections.Counter(
        (r["id"], v) for r in chunks.collect() for v in r["following"]
    )
    assert flat == collections.Counter((r["src"], r["dst"]) for r in edges.collect())


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "src bigint, dst bigint")
    assert degree.degree_histogram(empty).count() == 0
    assert pagerank.pagerank(empty).count() == 0
    assert degree.count_distinct_sources(empty).first()["n"] == 0
    assert degree.approx_distinct_sources(empty).first()["n"] == 0
    assert degree.graph_profile(empty).first()["max_out_degree"] == 0


def test_histogram_laws(spark, sf001):
    edges = traversal_jobs.edges_of(spark, sf001)
    hist = degree.degree_histogram(edges).collect()
    assert sum(r["degree"] * r["num_users"] for r in hist) == edges.count()
    assert sum(r["num_users"] for r in hist) == edges.select("src").distinct().count()


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_estimate_within_bound_for_any_split(spark, sf001, parts):
    edges = traversal_jobs.edges_of(spark, sf001).repartition(parts)
    exact = degree.count_distinct_sources(edges).first()["n"]
    est = degree.approx_distinct_sources(edges).first()["n"]
    assert abs(est - exact) <= 0.05 * exact


def test_top_k_ties_go_to_lower_id(spark):
    edges = spark.createDataFrame(
        [(5, 1), (5, 2), (3, 1), (3, 2), (9, 1), (2, 7)], "src bigint, dst bigint"
    )
    got = [(r["id"], r["degree"]) for r in degree.top_sources(edges, 2).collect()]
    assert got == [(3, 2), (5, 2)]
