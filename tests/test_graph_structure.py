"""Strong components, core numbers, reach and spanning forests, against plain-Python models."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from graphloom.operators import  spanning_forest, strong_components
from graphloom.operators.graph import SpreadEdges

EDGES = "src long, dst long"


def _graph(spark, edges, schema=EDGES):
    return spark.createDataFrame(edges, schema)


def _reached(edges, hops=10**9):
    """The set of vertices that each vertex reaches, itself included."""
    targets, found = defaultdict(set), {}
    for a, b in edges:
        targets[a].add(b)
        targets[b] |= set()
    for vertex in targets:
        seen = frontier = {vertex}
        for _ in range(hops):
            frontier = set().union(*(targets[v] for v in frontier)) - seen
            if not frontier:
                break
            seen = seen | frontier
        found[vertex] = seen
    return found


def _cores(edges):
    """Core numbers by taking away the vertex with fewest neighbours, one after the other."""
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        vertex = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[vertex]))
        core[vertex] = k
        for other in left.pop(vertex):
            left[other].discard(vertex)
    return {v: (len(near[v]), core[v]) for v in near}


def _forest(links):
    """Kruskal's algorithm over links in order of weight, then ends."""
    root, chosen = {}, []

    def find(v):
        while root.setdefault(v, v) != v:
            v = root[v]
        return v

    for weight, a, b in sorted((w, min(a, b), max(a, b)) for a, b, w in links if a != b):
        if find(a) != find(b):
            root[find(a)] = find(b)
            chosen.append((a, b, weight))
    return sorted(chosen)


def _graphs():
    rng = random.Random(11)
    chain = [(i, i + 1) for i in range(40)]
    ring = [(100 + i, 100 + (i + 1) % 37) for i in range(37)]
    yield chain + ring + [(40, 100), (200, 200), (5, 5), (7, 8)]
    yield [(i + 1, i) for i in range(40)] + [(3, 9)]
    yield [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(1, 30)]
    for n, m in ((30, 45), (60, 90), (25, 200)):
        yield [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]


def test_only_vertices_with_news_tell_their_neighbours(spark):
    links = _graph(spark, [(1, 2, True), (2, 1, False), (2, 3, True), (3, 2, False)], "src long, dst long, forward boolean")
    spread = SpreadEdges.build(links, carry=("forward",))
    state = spark.createDataFrame(
        [(1, 1, 1, 3, False, False), (2, 1, 1, 3, True, False), (3, 1, 2, 3, False, False)],
        "id long, n_salt int, above long, below long, new_above boolean, new_below boolean",
    )
    assert [tuple(r) for r in strong_components._told(spread, state).collect()] == [(3, 1, None)]


@pytest.mark.parametrize("seed", range(4))
def test_spanning_forest_equals_kruskal(spark, seed):
    rng = random.Random(seed)
    n = rng.choice([5, 40, 120])
    links = [(rng.randrange(n), rng.randrange(n), rng.choice([-1.0, -0.0, 0.0, 0.25, 0.5, 1.0, 7.5])) for _ in range(3 * n)]
    odd = [(1, None, 1.0), (1, 2, None), (1, 2, float("nan")), (1, 3, float("inf")), (900, 901, float("-inf"))]
    rows = spanning_forest.minimum_spanning_forest(_graph(spark, links + odd, f"{EDGES}, weight double")).collect()
    assert sorted(map(tuple, rows)) == _forest(links)
