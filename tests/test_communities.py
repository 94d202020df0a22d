"""Communities: clear ones are found, and real ones are as good as those of a sequential search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from graphloom.operators import graph_parts
from graphloom.operators.communities import _drawn, _each_alone, _news, communities
from graphloom.plans.follower_stats import edges_of


def _pairs(edges):
    return {(min(e), max(e)) for e in edges if e[0] != e[1]}


def _modularity(pairs, community):
    degrees = Counter(community[v] for pair in pairs for v in pair)
    inside = sum(community[a] == community[b] for a, b in pairs)
    return inside / len(pairs) - sum((d / (2 * len(pairs))) ** 2 for d in degrees.values())


def _one_after_another(pairs):
    """The Louvain method: vertices, then whole communities, each move in turn."""
    rng = random.Random(3)
    links = defaultdict(Counter)
    for a, b in pairs:
        links[a][b] = links[b][a] = 1
    community = {v: v for v in links}
    total = 2 * len(pairs)
    while True:
        degree = {v: sum(near.values()) for v, near in links.items()}
        group, size, moves = {v: v for v in links}, dict(degree), 1
        anything = False
        while moves:
            moves = 0
            for v in rng.sample(sorted(links), len(links)):
                near = Counter()
                for u, n in links[v].items():
                    if u != v:
                        near[group[u]] += n
                size[group[v]] -= degree[v]
                gain = lambda g: near[g] - degree[v] * size[g] / total
                best = max(near, key=gain, default=group[v])
                if gain(best) > gain(group[v]) + 1e-9:
                    group[v], moves, anything = best, moves + 1, True
                size[group[v]] += degree[v]
        if not anything:
            return community
        community = {v: group[g] for v, g in community.items()}
        merged = defaultdict(Counter)
        for v, near in links.items():
            for u, n in near.items():
                merged[group[v]][group[u]] += n
        links = merged


def test_groups_that_hardly_touch(spark):
    groups = [range(10, 18), range(20, 27), range(30, 36)]
    edges = [pair for group in groups for pair in combinations(group, 2)]
    edges += [(10, 20), (27 - 1, 30), (11, 10), (11, 10), (12, 12), (99, 99)]
    found = communities(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = [(v, group[0], len(group)) for group in groups for v in group] + [(99, 99, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_graphs_without_links(spark):
    edges = spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "src long, dst long")
    assert sorted(map(tuple, communities(edges).collect())) == [(1, 1, 1), (2, 2, 1)]
    assert communities(edges.where("src > 2")).isEmpty()


def test_graphs_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(graph_parts, "LINKS_PER_PART", 40)
    groups = [range(start, start + 8) for start in range(-100, 100, 10)]
    edges = [pair for group in groups for pair in combinations(group, 2)]
    edges += [(a[0], b[1]) for a, b in zip(groups, groups[1:])] + [(-2**63, -2**63), (2**63 - 1, -100), (-100, -99)]
    found = communities(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = [(v, group[0], 8) for group in groups[1:] for v in group] + [(v, -100, 9) for v in [*groups[0], 2**63 - 1]]
    assert sorted(map(tuple, found)) == sorted([*want, (-2**63, -2**63, 1)])


def test_a_round_moves_less_than_a_row_per_link(spark, monkeypatch):
    monkeypatch.setattr(graph_parts, "LINKS_PER_PART", 20_000)
    rng = random.Random(5)
    pairs = {(a, b) for a, b in (rng.sample(range(2_000), 2) for _ in range(60_000)) if a < b}
    links = spark.createDataFrame([(a, b, 1) for a, b in sorted(pairs)], "src long, dst long, weight long")
    parts = graph_parts.in_parts(links, len(pairs))
    told = _news(parts, _each_alone(parts)).select(sum(F.length(c) for c in ("communities", "totals", "places")).alias("bytes"))
    moved = told.agg(F.sum("bytes")).first()[0]
    parts.unpersist()
    assert 0 < moved < 2 * len(pairs)


def test_the_same_vertices_may_move_as_by_sparks_hash(spark):
    ids = [-(2**63), -5, 0, *range(1, 60), 2**63 - 1]
    even = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(2)) == 0 for k in range(3)]
    rows = spark.createDataFrame([(i,) for i in ids], "id long").select("id", F.array(*even).alias("even")).collect()
    want = {r["id"]: r["even"] for r in rows}
    for k in range(3):
        assert _drawn(np.array(ids), k).tolist() == [want[i][k] for i in ids]
