"""Streaming analyses run to completion over the files of a table.

Each job keeps its stream checkpoint and output under the session's shared
folder, keyed by the input folder, so running it again continues where it
stopped and counts nothing twice.  If a file that was read before has been
replaced or removed, the job begins anew with another checkpoint and output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import input_key, job_dir
from graphloom.sources import staging
from graphloom.sources.tables import table_path
from graphloom.streaming import follower_counts, line_ingest, user_sessions


def _files_of(data_dir: str, table: str) -> str:
    """A pattern for the table's files, whether it is one file or a folder.

    A stream only accepts folders and patterns.  The brackets make the path a
    pattern that matches nothing but the table.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def _continued(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """The folder in which the job goes on, or a new one if its input was replaced."""
    base = job_dir(spark, job, input_key(data_dir))
    now = staging.input_files(spark, table_path(data_dir, table))
    last, generation = staging.last_complete_round(spark, f"{base}/inputs"), 0
    if last is not None:
        seen = staging.read_round(spark, f"{base}/inputs", last, f"{_INPUT}, generation int")
        generation = seen.agg(F.max("generation")).first()[0] or 0
        generation += not seen.join(now, ["path", "size", "modified"], "left_anti").isEmpty()
    files = now.withColumn("generation", F.lit(generation))
    staging.stage_round(files, f"{base}/inputs", 0 if last is None else last + 1)
    return f"{base}/generation={generation}"


_INPUT = "path string, size bigint, modified timestamp"


def streamed_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-degree histogram maintained while follows rows stream in."""
    base = _continued(spark, "stream_histogram", data_dir, "follows")
    stream = follower_counts.follows_stream(spark, _files_of(data_dir, "follows"))
    follower_counts.run_follower_counts(stream, f"{base}/out", f"{base}/checkpoint", True)
    return follower_counts.read_histogram(spark, f"{base}/out")


def streamed_follower_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follower's running edge count, upserted into a keyed table."""
    base = _continued(spark, "stream_degrees", data_dir, "follows")
    stream = follower_counts.follows_stream(spark, _files_of(data_dir, "follows"))
    follower_counts.run_follower_counts(stream, f"{base}/out", f"{base}/checkpoint", False)
    return follower_counts.read_follower_table(spark, f"{base}/out")


def streamed_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid follow lines ingested as a stream (bad lines quarantined)."""
    base = _continued(spark, "stream_ingest", data_dir, "follow_lines")
    stream = line_ingest.follow_lines_stream(spark, _files_of(data_dir, "follow_lines"))
    line_ingest.run_ingest(stream, f"{base}/out", f"{base}/checkpoint")
    return line_ingest.read_edges(spark, f"{base}/out").select("line_id", "id", "follower_id")


def streamed_user_sessions(spark: SparkSession, data_dir: str, gap: int = user_sessions.GAP) -> DataFrame:
    """Every user's sessions, kept up to date while events stream in."""
    base = _continued(spark, f"stream_sessions_{gap}", data_dir, "events")
    stream = user_sessions.events_stream(spark, _files_of(data_dir, "events"))
    user_sessions.run_user_sessions(stream, f"{base}/out", f"{base}/checkpoint", gap)
    return user_sessions.read_sessions(spark, f"{base}/out")
