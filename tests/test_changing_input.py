"""Jobs, streams and views over tables that are folders or change between calls."""

from __future__ import annotations

import shutil

import pytest

from graphloom.plans import follower_stats, stream_jobs, traversal_jobs

SCHEMA = "id long, follower_id long, followed_at timestamp"


def _write(spark, rows, path, mode="overwrite"):
    spark.createDataFrame([(a, b, None) for a, b in rows], SCHEMA).coalesce(1).write.mode(mode).parquet(path)


def test_view_and_bfs_job_see_appended_rows(spark, tmp_path):
    path, data = str(tmp_path / "follows.parquet"), str(tmp_path)
    _write(spark, [(2, 1), (3, 2)], path)
    assert sorted(follower_stats.follows_histogram_through_view(spark, data).collect()) == [(1, 2)]
    out = str(tmp_path / "job")
    assert len(traversal_jobs.follows_bfs_job(spark, data, out_dir=out).collect()) == 3
    _write(spark, [(9, 3), (8, 1)], path, "append")
    view = f"SELECT edge_count, count(*) FROM {follower_stats.EDGE_COUNTS_VIEW} GROUP BY 1"
    assert sorted(map(tuple, spark.sql(view).collect())) == [(1, 2), (2, 1)]
    again = sorted(traversal_jobs.follows_bfs_job(spark, data, out_dir=out).collect())
    assert again == sorted(traversal_jobs.follows_bfs(spark, data).collect())
    assert len(again) == 5


def test_streams_read_a_folder_and_notice_a_replaced_file(spark, tmp_path):
    path, data = str(tmp_path / "follows.parquet"), str(tmp_path)
    expected = lambda: sorted(follower_stats.follows_out_degree(spark, data).collect())
    degrees = lambda: sorted(stream_jobs.streamed_follower_degrees(spark, data).collect())
    _write(spark, [(1, 7), (2, 7), (1, 8)], path)
    assert degrees() == expected()
    _write(spark, [(5, 7), (5, 9)], path, "append")
    assert degrees() == expected()
    _write(spark, [(1, 4), (2, 4)], path)
    assert degrees() == expected() == [(4, 2)]
    histogram = sorted(stream_jobs.streamed_degree_histogram(spark, data).collect())
    assert histogram == sorted(follower_stats.follows_degree_histogram(spark, data).collect())
