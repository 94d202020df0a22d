"""Corpus jobs over the tables in a folder.

Each takes ``(spark, data_dir)``, reads the whole of its table and returns one
row per document or page.  Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    personal_data,
    piecewise_hash,
    quality,
    ranked_search,
    simhash,
    source_mixing,
    token_blocks,
    token_counts,
    vantage_search,
)
from graphloom.llm.word_pieces import tokenizer_file
from graphloom.session import fresh_dir

GOOD_SCORE = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def multilingual_vocabulary() -> str:
    return byte_bpe.tokenizer_from_ranks(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and three digests."""
    return byte_bpe.round_trip_digests(documents(spark, data_dir), multilingual_vocabulary())


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model from the labelled documents that are not held out."""
    return quality.train_quality_model(docs, labels.where(~is_held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as a score from 0 to 1 and a decision."""
    docs = documents(spark, data_dir)
    model = learned_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read them back.

    Returns where each document starts among all ids, its token count and the
    checksum of its ids as little-endian 32-bit integers.
    """
    vocabulary = Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    path = fresh_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(documents(spark, data_dir), vocabulary, path, end_id=0)
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict matches counted by kind, and all spans.

    Spans are written ``kind:start:end`` and joined by commas; ``base_sha256``
    is the digest of the strict ones.
    """
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_personal_data_model(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined("strict_spans"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint, in hexadecimal, and near-duplicate group of every document."""
    groups = simhash.near_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies but for white space, and which one of them stays."""
    return exact_dedup.exact_groups(documents(spark, data_dir), hash_all=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return source_mixing.mix_sources(documents(spark, data_dir))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return line_dedup.drop_site_boilerplate(spark.read.parquet(f"{data_dir}/pages.parquet"))


def edit_tolerant_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise fingerprints of every document and of an edited copy of it."""
    return piecewise_hash.fingerprint_with_edits(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 2,048 tokens."""
    vocabulary = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return token_counts.count_tokens(documents(spark, data_dir), vocabulary)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty embeddings nearest to every twentieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vantage_search.nearest_vectors(embeddings, F.col("vec_id") % 20 == 0)
