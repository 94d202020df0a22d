"""Streaming jobs count every row exactly once across stops and restarts."""

from __future__ import annotations

import glob
import shutil

from pyspark.sql import functions as F

from graphloom.operators import degree
from graphloom.sources import tables
from graphloom.sources.edges import follow_edges
from graphloom.streaming import follower_counts, line_ingest


def split_into_files(df, folder, prefix, parts):
    """Write ``df`` as ``parts`` Parquet files named ``{prefix}-k.parquet``."""
    ordered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for k in range(parts):
        path = f"{folder}/stage-{k}"
        ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(spark, staged_path, folder, name):
    """Publish one staged file into the watched folder under ``name``."""
    (part,) = glob.glob(f"{staged_path}/part-*.parquet")
    shutil.copy(part, f"{folder}/{name}")


def test_histogram_and_upsert_survive_restart(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(follower_counts, "COMPACT_EVERY", 3)
    follows = tables.follows(spark, sf0001)
    staged = split_into_files(follows, str(tmp_path / "staged"), "follows", 7)
    watched = tmp_path / "watched"
    watched.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for k in range(2):
        move_in(spark, staged[k], str(watched), f"follows-{k}.parquet")
    stream = follower_counts.follows_stream(spark, str(watched), max_files_per_trigger=1)
    follower_counts.run_follower_counts(stream, target, ckpt, with_histogram=True)
    # restart with the same checkpoint after more files land; nothing is counted twice
    for k in range(2, 7):
        move_in(spark, staged[k], str(watched), f"follows-{k}.parquet")
    stream = follower_counts.follows_stream(spark, str(watched), max_files_per_trigger=1)
    follower_counts.run_follower_counts(stream, target, ckpt, with_histogram=True)
    follower_counts.run_follower_counts(
        follower_counts.follows_stream(spark, str(watched)), target, ckpt, with_histogram=True
    )
    edges = follow_edges(follows)
    want_hist = sorted(degree.degree_histogram(edges).collect())
    assert sorted(follower_counts.read_histogram(spark, target).collect()) == want_hist
    want_deg = sorted((r["id"], r["degree"]) for r in degree.out_degree(edges).collect())
    got_deg = sorted(tuple(r) for r in follower_counts.read_follower_table(spark, target).collect())
    assert got_deg == want_deg


def test_line_ingest_survives_restart(spark, sf0001, tmp_path):
    lines = tables.follow_lines(spark, sf0001)
    staged = split_into_files(lines, str(tmp_path / "staged"), "follow_lines", 3)
    watched = tmp_path / "watched"
    watched.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_in(spark, staged[0], str(watched), "follow_lines-0.parquet")
    line_ingest.run_ingest(line_ingest.follow_lines_stream(spark, str(watched)), target, ckpt)
    for k in (1, 2):
        move_in(spark, staged[k], str(watched), f"follow_lines-{k}.parquet")
    line_ingest.run_ingest(line_ingest.follow_lines_stream(spark, str(watched), max_files_per_trigger=1), target, ckpt)
    edges = line_ingest.read_edges(spark, target)
    quarantine = line_ingest.read_quarantine(spark, target)
    assert edges.count() + quarantine.count() == lines.count()
    assert edges.select("line_id").distinct().count() == edges.count()
    assert edges.join(quarantine, "line_id").isEmpty()
