"""Property tests on random small graphs against plain-Python models."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphloom.operators import degree, traversal

edge_lists = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40
)
SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def python_bfs(edges, seeds, max_hops):
    vertices = {v for e in edges for v in e}
    dist = {s: 0 for s in seeds if s in vertices}
    frontier = set(dist)
    for hop in range(1, max_hops + 1):
        nxt = {t for s, t in edges if s in frontier and t not in dist}
        for v in nxt:
            dist[v] = hop
        frontier = nxt
    return dist


@SETTINGS
@given(edges=edge_lists, seeds=st.lists(st.integers(0, 14), min_size=1, max_size=3), hops=st.integers(0, 4))
def test_bfs_matches_python(spark, edges, seeds, hops):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: r["distance"] for r in traversal.bfs(df, seeds, hops, targets_per_bucket=3).collect()}
    assert got == python_bfs(edges, seeds, hops)


@SETTINGS
@given(edges=edge_lists, parts=st.integers(1, 5))
def test_histogram_matches_counter(spark, edges, parts):
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(parts)
    out = collections.Counter(s for s, _ in edges)
    want = collections.Counter(out.values())
    got = {r["degree"]: r["num_users"] for r in degree.degree_histogram(df).collect()}
    assert got == dict(want)
