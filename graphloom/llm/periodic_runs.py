"""Stretches of text in which the same words come again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that holds at least three periods and 24 words and that no
neighbouring word extends.

Comparing every word with all of its earlier occurrences takes quadratic time on
a text that repeats one line.  Here a word's context is the words that follow
it, 16, 32, 64 and so on of them, and each context keeps only the diagonal (the
lag) to its nearest earlier occurrence active.  That finds every run: a run of
period ``q`` holds contexts of ``q`` to ``2 * q`` words, and there the nearest
equal one lies exactly ``q`` words back, or ``q`` would not be the smallest
period.  So a run is a stretch of neighbouring words with one lag, and its ends
follow from where the lag starts and stops.  A context that does not recur is not
made longer, so ordinary text ends after the first size.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.arrow_text import map_texts

#: A run has at least this many words, and at least three periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

#: The smallest context.  Runs of at least 24 words hold one for each period up to 16.
_CONTEXT = 16


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of contexts, each put together from those of its two halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def periodic_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs among hashed words.

    ``words`` holds the hashes of all words of several texts in a row, and
    ``text`` the number of the text that each belongs to, in ascending order.
    Starts count from the first word of all; rows are ordered by start, then
    period.
    """
    n, found = len(words), [np.empty((0, 3), dtype=np.int64)]
    context, size = words.astype(np.uint64), 1
    while size < _CONTEXT and len(context) > size:
        context, size = _joined(context[:-size], context[size:]), 2 * size
    if size < _CONTEXT:
        return found[0]
    # Contexts lie within one text, and those of different texts never match.
    at = np.flatnonzero(text[: len(context)] == text[size - 1 :][: len(context)])
    hashes = np.zeros(n, dtype=np.uint64)
    hashes[at] = _joined(context[at], text[at].astype(np.uint64))
    while len(at):
        order = np.argsort(hashes[at], kind="stable")
        sorted_hashes = hashes[at][order]
        same = sorted_hashes[1:] == sorted_hashes[:-1]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[1:][same]] = at[order[1:][same]] - at[order[:-1][same]]
        found.append(_ended_diagonals(at, lag, size))

        recurs = np.zeros(n + size, dtype=bool)
        recurs[at[order[1:][same]]] = recurs[at[order[:-1][same]]] = True
        at = at[recurs[at] & recurs[at + size]]
        at = at[text[at] == text[at + size]]
        hashes[at] = _joined(hashes[at], hashes[at + size])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended_diagonals(at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """The runs that neighbouring contexts with one lag make up.

    Each size of context answers for the lags that the smaller sizes did not.
    """
    least = 1 if size == _CONTEXT else size // 2 + 1
    chosen = (lag >= least) & (lag <= size)
    at, lag = at[chosen], lag[chosen]
    if not len(at):
        return np.empty((0, 3), dtype=np.int64)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0)) + 1
    first, last = np.r_[0, breaks], np.r_[breaks, len(at)] - 1
    period = lag[first]
    start = at[first] - period
    length = at[last] + size - start
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.column_stack([start, length, period])[long_enough]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every whole text: ``(doc_id, runs, collapsed)``.

    ``runs`` lists structs ``(start, length, period)`` by start, then period;
    words are what lies between ASCII white space, numbered from 0.
    ``collapsed`` is the text with one period left of each run and its words
    joined by single spaces.  NULL and empty texts have no runs and stay
    empty.  Every row is kept, also where ids repeat or are NULL, and other
    columns are not read.  Time grows with n log n for n words, whatever they
    are; memory with the longest text.
    """

    def start():
        def compute(texts: list[str]) -> list:
            # bytes.split cuts at ASCII white space only, as str.split does not
            words = [text.encode().split() for text in texts]
            ends = np.cumsum([len(w) for w in words])
            hashes = np.fromiter(map(hash, chain.from_iterable(words)), dtype=np.int64, count=int(ends[-1]))
            runs = periodic_runs(hashes, np.repeat(np.arange(len(texts)), [len(w) for w in words]))
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            listed: list[list[dict]] = [[] for _ in texts]
            keep = {}
            for doc, (begin, length, period) in zip(owner.tolist(), runs.tolist()):
                begin -= int(ends[doc]) - len(words[doc])
                listed[doc].append({"start": begin, "length": length, "period": period})
                keep.setdefault(doc, np.ones(len(words[doc]), dtype=bool))[begin + period : begin + length] = False
            left = [compress(w, keep[doc]) if doc in keep else w for doc, w in enumerate(words)]
            return [listed, [b" ".join(w).decode() for w in left]]

        return compute

    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_texts(docs, id_col, text_col, fields, start)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document about its runs.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256)``: the number of runs; the run with the most periods (on
    ties the first, then the one of smaller period; NULL without runs) and a
    thousand times its number of periods; and digests of the list of runs, one
    line ``start,length,period`` each, and of the collapsed text.
    """
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    most = F.aggregate(
        "runs",
        none,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs, id_col, text_col)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
