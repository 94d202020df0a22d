"""Continuously maintained follower counts and degree histogram.

``follows`` files are read as a stream (oldest file first).  A stateful
streaming aggregation keeps each follower's edge count in the state store
and, every micro-batch, emits the new totals of the followers the batch
touched (update mode).  A ``foreachBatch`` sink then

* appends those totals to a per-follower log, one folder per batch id; the
  keyed table is the latest total per follower, so a follower never has two
  rows and a batch writes only its own followers; every few batches the log
  is folded into a snapshot, which bounds what later batches read;
* turns the change of each touched follower (old total -> new total) into
  histogram moves (-1 at the old degree, +1 at the new) and writes the next
  version of the small degree histogram.

Exactly once: progress and state live in the stream checkpoint.  A batch
that is replayed after a stop recomputes the same totals and overwrites its
own folders, and every output of batch N is derived from the outputs of the
batches before N only, so a replay writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from graphloom.sources import tables
from graphloom.sources.staging import ensure_partitioned

LOG_SCHEMA = "follower_id bigint, degree bigint, batch bigint"

# Every this many batches the follower log is folded into a snapshot, so a
# batch reads one snapshot and a bounded tail of the log.
COMPACT_EVERY = 16
HIST_SCHEMA = "degree bigint, num_users bigint, version bigint"


def follows_stream(
    spark: SparkSession,
    path: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of follows rows from the Parquet files that ``path`` names or holds."""
    reader = (
        spark.readStream.schema(tables.FOLLOWS)
        .option("pathGlobFilter", file_pattern)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def follower_totals(stream: DataFrame) -> DataFrame:
    """Running edge count per follower, as a stateful streaming aggregation."""
    edges = stream.where(F.col("id").isNotNull() & F.col("follower_id").isNotNull())
    return edges.groupBy("follower_id").agg(F.count(F.lit(1)).alias("degree"))


def _prepare(spark: SparkSession, target: str) -> None:
    """Create the output folders, so that reading them never fails."""
    ensure_partitioned(spark, f"{target}/log", "follower_id bigint, degree bigint", "batch")
    ensure_partitioned(spark, f"{target}/snapshot", "follower_id bigint, degree bigint", "batch")
    ensure_partitioned(spark, f"{target}/snapshot_done", "seen boolean", "batch")
    ensure_partitioned(spark, f"{target}/histogram", "degree bigint, num_users bigint", "version")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _latest_snapshot(spark: SparkSession, target: str, before_batch: int | None) -> int | None:
    """The newest complete snapshot batch (below ``before_batch``), if any."""
    done = _read_or_empty(spark, f"{target}/snapshot_done", "seen boolean, batch bigint")
    if before_batch is not None:
        done = done.where(F.col("batch") < before_batch)
    return done.agg(F.max("batch")).first()[0]


def read_follower_table(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    _prepare(spark, target)
    return _follower_table(spark, target, before_batch)


def _follower_table(spark: SparkSession, target: str, before_batch: int | None) -> DataFrame:
    """The keyed table ``(follower_id, degree)``: latest total per follower.

    Reads the newest complete snapshot and only the log batches after it,
    both selected by partition pruning.
    """
    log = _read_or_empty(spark, f"{target}/log", LOG_SCHEMA)
    if before_batch is not None:
        log = log.where(F.col("batch") < before_batch)
    snapshot = _latest_snapshot(spark, target, before_batch)
    if snapshot is not None:
        base = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/snapshot")
        log = base.where(F.col("batch") == snapshot).unionByName(
            log.where(F.col("batch") > snapshot)
        )
    return log.groupBy("follower_id").agg(F.max_by("degree", "batch").alias("degree"))


def _compact(spark: SparkSession, target: str, batch_id: int) -> None:
    """Write the whole table as of ``batch_id`` as a snapshot, then mark it."""
    table = _follower_table(spark, target, batch_id + 1)
    table.write.mode("overwrite").parquet(f"{target}/snapshot/batch={batch_id}")
    spark.createDataFrame([(True,)], "seen boolean").write.mode("overwrite").parquet(
        f"{target}/snapshot_done/batch={batch_id}"
    )


def read_histogram(spark: SparkSession, target: str, before_batch: int | None = None) -> DataFrame:
    """``(degree, num_users)`` of the latest histogram version."""
    _prepare(spark, target)
    return _histogram(spark, target, before_batch)


def _histogram(spark: SparkSession, target: str, before_batch: int | None) -> DataFrame:
    versions = _read_or_empty(spark, f"{target}/histogram", HIST_SCHEMA)
    if before_batch is not None:
        versions = versions.where(F.col("version") < before_batch)
    latest = versions.agg(F.max("version").alias("v"))
    return versions.join(F.broadcast(latest), versions["version"] == latest["v"]).select(
        "degree", "num_users"
    )


def _write_batch(updates: DataFrame, batch_id: int, target: str, with_histogram: bool) -> None:
    # Used several times below; without this the aggregation would run each time.
    updates = updates.select("follower_id", F.col("degree").cast("bigint").alias("degree")).persist()
    try:
        _write_totals(updates, batch_id, target, with_histogram)
    finally:
        updates.unpersist()


def _write_totals(updates: DataFrame, batch_id: int, target: str, with_histogram: bool) -> None:
    spark = updates.sparkSession
    if with_histogram:
        # previous totals of this batch's followers only; the semi-join is
        # pushed below the latest-total aggregation onto the log rows
        before = _follower_table(spark, target, batch_id).join(
            updates.select("follower_id"), "follower_id", "left_semi"
        )
        touched = updates.join(
            before.withColumnRenamed("degree", "old"), "follower_id", "left"
        )
        moves = touched.select(
            F.explode(
                F.array(
                    F.struct(F.col("degree").alias("degree"), F.lit(1).alias("delta")),
                    F.struct(F.col("old").alias("degree"), F.lit(-1).alias("delta")),
                )
            ).alias("m")
        ).where(F.col("m.degree").isNotNull())
        deltas = moves.groupBy(F.col("m.degree").alias("degree")).agg(
            F.sum("m.delta").alias("delta")
        )
        previous = _histogram(spark, target, batch_id)
        merged = (
            previous.join(deltas, "degree", "full")
            .select(
                "degree",
                (F.coalesce("num_users", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                .cast("bigint")
                .alias("num_users"),
            )
            .where(F.col("num_users") != 0)
        )
        merged.select("degree", "num_users").write.mode("overwrite").parquet(
            f"{target}/histogram/version={batch_id}"
        )
    updates.write.mode("overwrite").parquet(f"{target}/log/batch={batch_id}")
    if (batch_id + 1) % COMPACT_EVERY == 0:
        _compact(spark, target, batch_id)


def run_follower_counts(
    stream: DataFrame, target: str, checkpoint: str, with_histogram: bool
) -> None:
    """Run the stream until every available file is processed, then stop."""
    _prepare(stream.sparkSession, target)
    query = (
        follower_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, target, with_histogram))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
