"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from graphloom.operators.components import connected_components


def _expected(links):
    groups: list[set] = []
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        touched = [g for g in groups if a in g or b in g]
        groups = [g for g in groups if g not in touched] + [{a, b}.union(*touched)]
    return {(node, min(group)) for group in groups for node in group if node != min(group)}


def test_chains_stars_and_odd_links(spark):
    draw = random.Random(1)
    chain = list(range(100, 160))
    draw.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(8, 30)), (30, 7), (1, 1), (None, 3), (2, None), (5, 4), (4, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(set(found))
    assert {(r.node, r.component) for r in found} == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
