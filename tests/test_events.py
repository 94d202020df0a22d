"""Sessions from a stream and last earlier events, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows, duck
from graphloom.operators.as_of import latest_before
from graphloom.plans import event_jobs, stream_jobs
from graphloom.sources import tables
from graphloom.streaming import keyed_log, user_sessions

START = dt.datetime(2024, 3, 9, 20)  # clocks change in New York within the hours that follow
EVENT = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_last_click_matches_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(event_jobs.last_click_before_purchase(spark, folder), duck(folder), event_jobs.LAST_CLICK_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_streamed_sessions_match_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(stream_jobs.streamed_user_sessions(spark, folder), duck(folder), event_jobs.SESSIONS_SQL)


@pytest.mark.parametrize("block_seconds", [1, 3600, 10**7])
def test_latest_before_whatever_the_blocks(spark, block_seconds):
    rng = random.Random(2)
    draw = lambda n: [(i, rng.choice([1, 1, 1, 2, None]), START + dt.timedelta(seconds=rng.randrange(40))) for i in range(n)]
    rows, others = draw(60), draw(40) + [(99, 1, None)]
    schema = "value long, key long, time timestamp_ntz"
    found = latest_before(spark.createDataFrame(rows, schema), spark.createDataFrame(others, schema), "key", "time", "value", block_seconds)
    want = []
    for value, key, time in rows:
        earlier = [(t, v) for v, k, t in others if k == key and t is not None and t < time]
        if key is not None:
            want.append((value, key, time, *max(earlier, default=(None, None))))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def _sessions(events, gap):
    """Sessions of ``(event_id, ts, user_id)`` rows."""
    rows = []
    for user in {u for _, t, u in events if u is not None}:
        held = sorted((t, e) for e, t, u in events if u == user and t is not None)
        while held:
            n = next((i for i in range(1, len(held)) if held[i][0] - held[i - 1][0] > gap), len(held))
            rows.append((user, held[0][0], held[n - 1][0], len({e for _, e in held[:n]})))
            held = held[n:]
    return sorted(rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_late_and_repeated_events_correct_the_sessions(spark, tmp_path, monkeypatch, zone):
    """Events arrive in any order, over two runs and several batches."""
    monkeypatch.setattr(keyed_log, "FOLD_EVERY", 3)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rng = random.Random(6)
        events = [(i % 110, START + dt.timedelta(minutes=rng.randrange(0, 3000)), rng.choice([1, 1, 2, 3, None])) for i in range(130)]
        events += [(500, None, 1), (501, START + dt.timedelta(minutes=60), 9), (502, START + dt.timedelta(minutes=120), 9)]
        arriving = events + rng.sample(events, 30)
        rng.shuffle(arriving)
        watched, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
        for upto in (3, 8):
            for part in range(0 if upto == 3 else 3, upto):
                rows = [(e, t, u, "click", None, None) for e, t, u in arriving[part::8]]
                spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(watched)
            stream = user_sessions.events_stream(spark, watched, max_files_per_trigger=1)
            user_sessions.run_user_sessions(stream, target, checkpoint, gap=3600)
        found = sorted(map(tuple, user_sessions.read_sessions(spark, target).collect()))
        assert found == _sessions(events, dt.timedelta(hours=1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    rows = [(i, START + dt.timedelta(hours=h), 1, None, None, None) for i, h in enumerate([0, 9, 5, 30, 14])]
    events = spark.createDataFrame(rows, EVENT)
    target = str(tmp_path / "out")
    for batch in (0, 1, 1, 2, 2):
        user_sessions.ensure_partitioned(spark, f"{target}/events", user_sessions._EVENTS, "batch")
        user_sessions._write_batch(events.where(f"event_id % 3 = {batch}"), batch, target, user_sessions.GAP)
    found = [tuple(r) for r in user_sessions.read_sessions(spark, target).orderBy("session_start").collect()]
    assert found == _sessions([r[:3] for r in rows], dt.timedelta(hours=6))
    assert tables.EVENTS.fieldNames() == events.columns
