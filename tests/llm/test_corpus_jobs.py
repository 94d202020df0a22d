"""The corpus jobs and the pipeline over small made-up tables, empty ones too."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from graphloom.llm import corpus_jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


GOOD, BAD = 160, 100
PROSE = "the sea was calm and people walked along old streets to find their quiet homes again before night".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(3)
    good = [" ".join(draw.choices(PROSE, k=draw.randint(30, 200))) for _ in range(GOOD)]
    bad = [" ".join(f"$$ {draw.randint(0, 99)} !!" for _ in range(60)) for _ in range(BAD)]
    texts = [*good, *bad, good[0], good[0].replace(" ", "  "), good[1], None, ""]
    rows = [(i, t, None, draw.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < GOOD), 0) for i in range(GOOD + BAD)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_groups_carry_the_digest_of_the_normal_text(spark, folder):
    texts = _rows(corpus_jobs.documents(spark, folder))
    for doc_id, row in _rows(corpus_jobs.exact_duplicate_groups(spark, folder)).items():
        normal = re.sub(r"[ \t-\r]+", " ", texts[doc_id].text or "")
        assert row.text_sha256 == hashlib.sha256(normal.encode()).hexdigest()
    assert row.group_size >= 1


def test_edited_texts_end_with_the_next_document(spark, folder):
    """After each document comes the one with the next lower id, after the last the first."""
    texts = {i: r.text or "" for i, r in _rows(corpus_jobs.documents(spark, folder)).items()}
    for doc_id, row in _rows(corpus_jobs.edit_tolerant_fingerprints(spark, folder)).items():
        text, following = texts[doc_id], texts[(doc_id - 1) % len(texts)]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_scores_mark_held_out_documents(spark, folder):
    import zlib

    rows = _rows(corpus_jobs.scored_documents(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert all(r.predicted == int(r.score >= 0.7) for r in rows.values())
    assert sum(rows[i].predicted == (i < GOOD) for i in range(GOOD + BAD)) >= 0.95 * (GOOD + BAD)


def test_pipeline_keeps_good_texts_once(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids", "token_starts"]
    kept = {r.doc_id for r in tokens.collect()}
    copies = {GOOD + BAD, GOOD + BAD + 1, GOOD + BAD + 2}
    assert len(kept & set(range(GOOD))) > GOOD // 3
    assert not kept & set(range(GOOD, GOOD + BAD)) and not kept & copies


def test_pipeline_and_scores_of_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_jobs.scored_documents(spark, str(tmp_path)).count() == 0
