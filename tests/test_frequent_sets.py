"""Sets of items that occur together, against counting every set in plain Python."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from graphloom.operators.frequent_sets import frequent_sets


def _found(spark, rows, minimum):
    sets = frequent_sets(spark.createDataFrame(rows, "basket long, item long"), minimum).collect()
    assert len({tuple(r["items"]) for r in sets}) == len(sets)
    return {tuple(r["items"]): r["baskets"] for r in sets}


@pytest.mark.parametrize("minimum", [3, 12])
def test_sets_equal_a_count_of_every_set(spark, minimum):
    draw = random.Random(3)
    # Item 0 is in nearly every basket, basket 0 holds all items, and rows repeat.
    rows = [(b, i) for b in range(60) for i in range(9) if b == 0 or draw.random() < 0.9 / (i + 1) + 0.15]
    held = collections.defaultdict(set)
    for basket, item in rows:
        held[basket].add(item)
    counts = collections.Counter(
        items for has in held.values() for size in range(2, 10) for items in itertools.combinations(sorted(has), size)
    )
    want = {items: n for items, n in counts.items() if n >= minimum}
    assert want and _found(spark, rows + rows[::2], minimum) == want


def test_repeated_rows_do_not_make_an_item_frequent(spark):
    assert _found(spark, [(1, 5), (1, 5), (1, 6), (1, 6), (2, 6)], 2) == {}
    assert _found(spark, [(1, 5), (2, 5), (3, -7), (4, -7)], 2) == {}
    assert _found(spark, [(1, 2**60), (1, -7), (2, -7), (2, 2**60)], 2) == {(-7, 2**60): 2}


def test_no_rows_have_no_sets(spark):
    assert _found(spark, [], 1) == {}
    with pytest.raises(ValueError):
        _found(spark, [], 0)
