"""Delimited-text parsing, sinks, staging and catalog tables."""

from __future__ import annotations

import pytest
from graphloom.sources import catalog

# Raw follow lines, made up for the test: good ones and every kind of bad one.
LINES = [
    (1, "3,1"),
    (2, "3,1,extra"),
    (3, "4"),
    (4, "5,x"),
    (5, "6,"),
    (6, "7,01"),
    (7, "9007199254740992,9007199254740993"),
    (8, " 12,34"),
    (9, "12,34\r"),
    (10, ""),
    (11, "+5,-6"),
    (12, "9223372036854775808,1"),
    (13, "１２,3"),
    (14, "1\t2"),
    (15, "id,follower_id"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string")


def test_view_replace_and_drop(spark):
    catalog.create_view(spark, "v_under_test", "SELECT 1 AS x")
    catalog.create_view(spark, "v_under_test", "SELECT 2 AS x")
    assert spark.table("v_under_test").first()["x"] == 2
    catalog.drop_view(spark, "v_under_test")
    catalog.drop_view(spark, "v_under_test")
    assert not spark.catalog.tableExists("v_under_test")
