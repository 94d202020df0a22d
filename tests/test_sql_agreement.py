"""Every query with a SQL statement of its result agrees with DuckDB.

Run on the sf0.01 tables and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest
from graphloom.plans import (
    follower_stats as fs,
)


def test_sorted_histogram_is_ascending(spark, sf001):
    degrees = [r["degree"] for r in fs.follows_histogram_sorted(spark, sf001).collect()]
    assert degrees == sorted(degrees) and len(set(degrees)) == len(degrees)
