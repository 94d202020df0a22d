"""From raw documents to token ids, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns the rows that the
next one works on.  ``run`` writes each stage as Parquet to the shared folder
and reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm import byte_bpe, corpus_jobs, exact_dedup, quality, simhash, source_mixing
from graphloom.session import cut_lineage


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = corpus_jobs.learned_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.keep_good(docs, model, threshold=corpus_jobs.GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and where in the text they start."""
    return byte_bpe.encode_texts(docs, corpus_jobs.multilingual_vocabulary(), with_starts=True)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
