"""Every operator gives the same rows when its input has columns named like its own."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from graphloom.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    personal_data,
    piecewise_hash,
    quality,
    simhash,
    source_mixing,
    token_blocks,
    token_counts,
)
from graphloom.llm.word_pieces import tokenizer_file
from graphloom.session import fresh_dir

OTHERS = (
    "id label size key place text_sha256 keep_id kept group_size fingerprint component_id component first_id node "
    "bucket tile slot bits again digest count score document times copies cut skipped target behind at end n_tokens "
    "token_ids part host lines line n seen examples example strict_spans spans a b low high batch start weight dropped"
).split()


def _vocabulary(name: str) -> str:
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


def _stored(docs):
    path = fresh_dir(docs.sparkSession, "stored-tokens")
    token_blocks.write_token_blocks(docs, _vocabulary("byte_bpe_50k.json"), path)
    return token_blocks.read_token_blocks(docs.sparkSession, path)


def _labels(docs):
    numbers = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    return numbers.distinct().select("*", *(F.lit("x").alias(name) for name in ("id", "label", "text")))


OPERATORS = {
    "encode": lambda d: byte_bpe.encode_texts(d, _vocabulary("byte_bpe_50k.json")),
    "score": lambda d: quality.score_quality(d, quality.train_quality_model(d, _labels(d))),
    "good": lambda d: quality.keep_good(d, quality.train_quality_model(d, _labels(d))).select("doc_id"),
    "store": _stored,
    "personal data": lambda d: personal_data.find_personal_data(d, personal_data.train_personal_data_model(d)),
    "near groups": simhash.near_groups,
    "near copies": lambda d: simhash.keep_one_per_group(d).select("doc_id"),
    "exact groups": exact_dedup.exact_groups,
    "exact copies": lambda d: exact_dedup.drop_copies(d).select("doc_id"),
    "mix": source_mixing.mix_sources,
    "mixed": lambda d: source_mixing.mixed_documents(d).select("doc_id"),
    "lines": lambda d: line_dedup.drop_site_boilerplate(d, "doc_id", "source", "text"),
    "piecewise": piecewise_hash.fingerprint_with_edits,
    "count": lambda d: token_counts.count_tokens(d, _vocabulary("word_bpe_49k.json")),
}


@pytest.fixture(scope="module")
def plain(spark):
    """Made-up prose and junk, with NULLs, repeats and very long numbers."""
    words = "the sea was calm and people walked along old streets to find quiet homes".split()
    rows = []
    for i in range(60):
        chosen = [words[(i * 7 + j * j) % len(words)] for j in range(50)]
        rows.append((i, " ".join(chosen) if i % 3 else " | ".join(w.upper() + "$$" for w in chosen), f"s{i % 3}"))
    zeros = "0" * 5000
    rows += [(100, None, None), (None, "x", None), (None, None, "s1"), rows[5], (101, f"{zeros}1.2.3.4 {zeros}.9.8.7 12", "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_do_not_matter(plain, name):
    clashing = plain.select("*", *(F.lit("x").alias(other) for other in OTHERS))
    assert rows_of_spark(OPERATORS[name](clashing)) == rows_of_spark(OPERATORS[name](plain))


def test_personal_data_of_an_empty_table(plain):
    assert OPERATORS["personal data"](plain.limit(0)).collect() == []


def test_zeros_before_an_address_part_do_not_count():
    text = "0" * 5000 + "1.2.3.4"
    assert [ok for (kind, *_), ok in personal_data.strict_matches(text) if kind == "ip"] == [True]
