"""Streaming ingestion of raw follow lines into an edge table and a quarantine.

Landing lines are read as a stream; every micro-batch is validated once and
split by the same validity expression, so each line lands in exactly one of
the two tables.  Each batch overwrites its own folder (``batch=N``) in both
tables, which makes a replayed batch after a restart idempotent; progress is
kept in the stream checkpoint.  Arrival time plays no part: late files are
ingested like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from graphloom.sources import tables
from graphloom.sources.staging import ensure_partitioned
from graphloom.sources.delimited import FOLLOW_FIELDS, parse_fields, valid_follow_line

EDGE_SCHEMA = "line_id bigint, id bigint, follower_id bigint"
QUARANTINE_SCHEMA = "line_id bigint, source_file string, line string"


def follow_lines_stream(
    spark: SparkSession,
    path: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = (
        spark.readStream.schema(tables.FOLLOW_LINES)
        .option("pathGlobFilter", file_pattern)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    ok = valid_follow_line()
    batch.where(~ok).select("line_id", "source_file", "line").write.mode("overwrite").parquet(
        f"{target}/quarantine/batch={batch_id}"
    )
    parse_fields(batch.where(ok), FOLLOW_FIELDS, on_bad="null", keep=["line_id"]).write.mode(
        "overwrite"
    ).parquet(f"{target}/edges/batch={batch_id}")


def run_ingest(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Ingest every available line, then stop."""
    _prepare(stream.sparkSession, target)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _prepare(spark: SparkSession, target: str) -> None:
    """Create both tables' folders, so that reading them never fails."""
    ensure_partitioned(spark, f"{target}/edges", EDGE_SCHEMA, "batch")
    ensure_partitioned(spark, f"{target}/quarantine", QUARANTINE_SCHEMA, "batch")


def read_edges(spark: SparkSession, target: str) -> DataFrame:
    _prepare(spark, target)
    return spark.read.schema(EDGE_SCHEMA).parquet(f"{target}/edges")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    _prepare(spark, target)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine")
