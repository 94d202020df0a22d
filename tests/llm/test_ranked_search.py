"""Ranked search, against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from graphloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    sizes = [sum(h.values()) for _, h in held]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for _, h in held for t in h)
    rows = []
    for item_id, text in items:
        scored = []
        for (doc_id, tf), n in zip(held, sizes):
            common = set(_terms(text)) & set(tf)
            m = 50 + 50 * n * n_docs // n_terms if n else 50
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in common}
            score = sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in common)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            rows.append((item_id, rank, doc_id, -score))
    return sorted(rows, key=repr)


def _texts(rng, n):
    """Made-up texts over a few frequent and many rare words."""
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(20_000)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([0, 3, 20, 200]))) for _ in range(n)]


def _search(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id long, score string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search_documents(docs.repartition(3), items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("tree_size,bounds", [(200, 24_000_000), (4_000_000, 24_000_000), (4_000_000, 1)])
def test_equals_scoring_everything(spark, monkeypatch, tree_size, bounds):
    monkeypatch.setattr(ranked_search, "TERMS_PER_TREE", tree_size)
    monkeypatch.setattr(ranked_search, "BOUNDS_PER_TREE", bounds)
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 4)
    rng = random.Random(3)
    texts = _texts(rng, 400)
    texts += [texts[7]] * 40 + [None, "", "ÄÖ w1 ÄÖ", "W1_w1-W2", "äö"]
    docs = list(enumerate(texts)) + [(None, texts[7]), (5, texts[5])]
    items = list(enumerate([*texts[:12], texts[7], "nothing known here", "", None, "ÄÖ", "w1 w1 w2"]))
    assert _search(spark, docs, items, 10) == _expected(docs, items, 10)


def test_passes_over_blocks_of_items_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 4)
    rng = random.Random(4)
    docs, items = list(enumerate(_texts(rng, 60))), list(enumerate(_texts(rng, 9)))
    assert _search(spark, docs, items, 50) == _expected(docs, items, 50)


def test_a_search_passes_over_hopeless_branches(monkeypatch):
    import numpy as np

    n = 6400
    terms = np.concatenate([[0, 1 + i // 640] for i in range(n)])
    ones = np.ones(2 * n, dtype=np.int64)
    tree = ranked_search.DocumentTree(terms, ones, np.full(n, 2), np.full(n, 100), 11)
    calls = []
    monkeypatch.setattr(ranked_search.np, "lexsort", lambda keys, real=np.lexsort: calls.append(1) or real(keys))
    found, _ = tree.search(np.array([0, 4]), np.array([1, 900]), np.arange(n), 10)
    assert found.tolist() == list(range(1920, 1930))
    assert len(calls) <= 10 < len(tree.nodes)


def test_trees_have_few_nodes_whatever_the_paths():
    import numpy as np

    rng = np.random.default_rng(5)
    for spread in (1, 3, 40, 5000):
        counts = rng.integers(1, 9, 5000)
        terms = np.concatenate([rng.choice(8 + spread, n, replace=False) for n in counts])
        ones = np.ones(len(terms), dtype=np.int64)
        tree = ranked_search.DocumentTree(terms, ones, counts, np.full(5000, 100), 8 + spread)
        assert len(tree.nodes) <= 4 * 5000 / ranked_search.LEAF_DOCUMENTS


def test_empty_tables(spark):
    assert _search(spark, [(1, "a b")], [(1, "a")], 5) == _expected([(1, "a b")], [(1, "a")], 5)
    assert _search(spark, [], [(1, "a")], 5) == []
    assert _search(spark, [(1, "a b")], [], 5) == []
