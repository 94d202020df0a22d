"""Runs of repeated words, against a search that tries every period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from graphloom.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, period int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], SCHEMA)


def _runs(words):
    """Every maximal stretch per period; one that a smaller period explains is left out."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(24, 3 * q) and not any(s <= start and s + n >= i for s, n, _ in found):
                found.append((start, i - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    """Made-up texts that repeat themselves in many ways."""
    rng = random.Random(5)
    texts = ["", None, " \t\n", "a", "a " * 23, "a " * 24, " x " * 30 + "end", "a\x1cb " * 40]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([30, 100, 400]):
            part = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(1, 40))]
            words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[: rng.randint(0, len(part))]
        texts.append(" ".join(words))
    inner = ("a b " * 20 + "c ") * 4
    return texts + [inner, inner * 3, "x " * 50 + "y " + "x " * 50, ("x " * 50 + "y ") * 5, ("p q " * 30).replace(" ", "\n")]


def test_runs_equal_those_of_a_search_over_all_periods(spark):
    texts = _texts()
    rows = periodic_runs.collapse_runs(_docs(spark, texts)).orderBy("doc_id").collect()
    some = 0
    for row, text in zip(rows, texts, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        some += len(runs)
    assert some > 100


def test_report_names_the_run_with_most_periods(spark):
    texts = _texts()
    rows = periodic_runs.run_report(_docs(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        runs = _runs((text or "").encode().split())
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        s, n, q = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == (s, n, q)
        assert row.exponent_milli == (None if q is None else 1000 * n // q)


@pytest.mark.parametrize("text", ["w " * 400_000, "w " * 200_000 + "v " + "w " * 200_000, "a b c " * 150_000])
def test_long_repetitive_texts_take_no_quadratic_time(spark, text):
    row = periodic_runs.run_report(_docs(spark, [text])).first()
    assert row.n_runs == text.count("v ") + 1


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "z " * 30), (1, "z " * 30), (None, "z " * 30)], "doc_id long, text string")
    assert [r.n_runs for r in periodic_runs.run_report(rows).collect()] == [1, 1, 1]
    assert periodic_runs.run_report(rows.limit(0)).count() == 0
