"""Sessions of users, kept up to date while events arrive in any order.

A session is a longest possible run of one user's events in which none comes
more than a gap after the one before.  An event can arrive however late, so no
watermark may close a session: a batch looks up the sessions that its events
touch, joins what now belongs together and replaces them in the table.

Time is cut into slots as long as the gap.  A user's events in one slot always
share a session, so a slot is one row here however many events it holds, and a
very busy user costs no task more than the length of their history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.columns import wall_clock_micros
from graphloom.session import cut_lineage, discard
from graphloom.sources import tables
from graphloom.sources.staging import ensure_partitioned
from graphloom.streaming.keyed_log import KeyedLog

#: Six hours, in seconds.
GAP = 21_600

_EVENTS = "user_id bigint, slot bigint, event_id bigint, first timestamp_ntz, last timestamp_ntz"


def events_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of events from the Parquet files that ``path`` names or holds."""
    reader = spark.readStream.schema(tables.EVENTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _slot(time: str, gap: int) -> Column:
    return F.floor(wall_clock_micros(time) / (gap * 1_000_000))


def _sessions(spark: SparkSession, target: str) -> KeyedLog:
    columns = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
    return KeyedLog(spark, f"{target}/sessions", ("user_id", "session_start"), columns)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """``(user_id, session_start, session_end, event_count)`` of all events so far."""
    return _sessions(spark, target).read()


def merged_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Join spans ``(user_id, start, end, is_new)`` that are at most ``gap`` seconds apart.

    Returns ``(user_id, session_start, session_end, replaced)`` for those that
    hold a new one; ``replaced`` lists the starts of the old ones.
    """
    in_order = Window.partitionBy("user_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("start") > reached + F.expr(f"INTERVAL '{int(gap)}' SECOND"))
    marked = spans.withColumn("begins", F.when(begins, F.col("start")))
    joined = marked.withColumn("session_start", F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = joined.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"),
        F.collect_list(F.when(~F.col("is_new"), F.col("start"))).alias("replaced"),
        F.bool_or("is_new").alias("changed"),
    )
    return sessions.where("changed").drop("changed")


def _write_batch(events: DataFrame, batch: int, target: str, gap: int) -> None:
    spark, log = events.sparkSession, f"{target}/events"
    slots = (
        events.where("user_id is not null and ts is not null")
        .groupBy("user_id", _slot("ts", gap).alias("slot"), "event_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    # In order of slot, so that later batches skip what lies at other times.
    slots.sortWithinPartitions("slot").write.mode("overwrite").parquet(f"{log}/batch={batch}")
    arrived = spark.read.schema(_EVENTS).parquet(f"{log}/batch={batch}")

    sessions = _sessions(spark, target)
    new = arrived.groupBy("user_id", "slot").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    old = sessions.read(batch).join(arrived.select("user_id"), "user_id", "left_semi")
    spans = new.select("user_id", "start", "end", F.lit(True).alias("is_new")).union(
        old.select("user_id", "session_start", "session_end", F.lit(False))
    )
    merged = cut_lineage(merged_spans(spans, gap), "merged-sessions")

    # A session's events are counted anew: repeated and late ones may know each other.
    ends = merged.select("user_id", "session_start", _slot("session_start", gap).alias("a"), _slot("session_end", gap).alias("b"))
    low, high = ends.agg(F.min("a"), F.max("b")).first()
    known = spark.read.schema(f"{_EVENTS}, batch bigint").parquet(log)
    if low is not None:
        known = known.where(F.col("slot").between(low, high))
    held = ends.select("user_id", "session_start", F.explode(F.sequence("a", "b")).alias("slot"))
    counts = (
        known.where(F.col("batch") <= batch)
        .join(held, ["user_id", "slot"])
        .select("user_id", "session_start", "event_id")
        .distinct()
        .groupBy("user_id", "session_start")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    live = merged.join(counts, ["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "event_count", F.lit(True).alias("live")
    )
    gone = merged.select("user_id", F.explode("replaced").alias("start"), "session_start").where("start != session_start")
    none = gone.select("user_id", "start", F.lit(None).cast("timestamp_ntz"), F.lit(0).cast("long"), F.lit(False))
    sessions.write(live.union(none), batch)
    discard(merged)


def run_user_sessions(stream: DataFrame, target: str, checkpoint: str, gap: int = GAP) -> None:
    """Take all available events into the sessions under ``target``, then stop.

    Progress is kept under ``checkpoint``, so the next call goes on from there.
    Events without user or time are left out; repeated ones count once.
    """
    ensure_partitioned(stream.sparkSession, f"{target}/events", _EVENTS, "batch")
    query = (
        stream.select("event_id", "user_id", "ts")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda events, batch: _write_batch(events, batch, target, gap))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
