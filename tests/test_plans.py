"""Physical plans: filters reach the scan, no Python in the operators, top-k."""

from __future__ import annotations

import contextlib
import io

from graphloom.operators import degree, message_loop
from graphloom.plans import follower_stats, rank_jobs, staff_jobs, traversal_jobs


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_edge_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(follower_stats.follows_degree_histogram(spark, sf0001))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(follower_id)]" in plan
    assert "ReadSchema: struct<id:bigint,follower_id:bigint>" in plan


def test_top_k_is_take_ordered(spark, sf0001):
    plan = plan_text(follower_stats.follows_top_followers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_department_side_is_broadcast(spark, sf0001):
    df = staff_jobs.employee_department_names(spark, sf0001)
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_no_python_evaluation_in_operators(spark, sf0001):
    edges = follower_stats.edges_of(spark, sf0001)
    for df in (
        degree.graph_profile(edges),
        traversal_jobs.follows_relax_once(spark, sf0001),
        rank_jobs.follows_transition_weights(spark, sf0001),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_histogram_combines_before_shuffle(spark, sf0001):
    plan = plan_text(follower_stats.follows_degree_histogram(spark, sf0001))
    assert plan.count("HashAggregate") >= 4


def test_edges_of_few_vertices_are_found_without_a_shuffle(spark):
    edges = spark.createDataFrame([(1, 2, 0.5), (2, 3, 1.0), (3, 1, 2.0), (4, 4, 0.0), (5, 1, 1.0)], "src long, dst long, weight double")
    near = message_loop.edges_of_few(edges, spark.createDataFrame([(1,), (9,)], "id long"))
    assert near.columns == edges.columns
    assert sorted((r.src, r.dst) for r in near.collect()) == [(1, 2), (3, 1), (5, 1)]
    assert "hashpartitioning" not in plan_text(near)
