"""Analyses of what users do (table ``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.as_of import latest_before
from graphloom.sources import tables

LAST_CLICK_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT DISTINCT event_id, user_id, ts FROM e WHERE event_type = 'purchase'),
c AS (SELECT user_id, ts AS click_ts, max(event_id) AS click_id FROM e WHERE event_type = 'click' GROUP BY ALL)
SELECT p.event_id, p.user_id, p.ts, c.click_id, c.click_ts
FROM p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts > c.click_ts
"""

SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR, true) AS begins FROM e),
s AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count
FROM s GROUP BY user_id, session
"""


def last_click_before_purchase(
    spark: SparkSession, data_dir: str, target: str = "purchase", earlier: str = "click"
) -> DataFrame:
    """For every purchase, the last click that the same user made before it."""
    events = tables.events(spark, data_dir)
    of_type = lambda name: events.where(F.col("event_type") == name).select("event_id", "user_id", "ts")
    joined = latest_before(of_type(target).distinct(), of_type(earlier), "user_id", "ts", "event_id")
    return joined.select("event_id", "user_id", "ts", F.col("other_value").alias("click_id"), F.col("other_time").alias("click_ts"))
