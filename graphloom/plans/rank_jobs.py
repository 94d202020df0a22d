"""Rank, message and vertex-table analyses of the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import format_rank_line
from graphloom.operators import graph, message_loop, pagerank
from graphloom.plans.follower_stats import FOLLOW_EDGES_SQL, edges_of
from graphloom.plans.weighted_jobs import weighted_edges_of
from graphloom.session import input_key, job_dir
from graphloom.sources import sinks, tables

TRANSITION_WEIGHTS_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}), d AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0::DOUBLE / d.n AS weight FROM e JOIN d USING (src)
"""

INVERSE_DEGREE_MESSAGES_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}), d AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.dst AS id, sum(1.0::DOUBLE / d.n) AS msg FROM e JOIN d USING (src) GROUP BY e.dst
"""

VERTEX_TABLE_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT account_id FROM accounts),
d AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src)
SELECT ids.id, CAST(coalesce(d.n, 0) AS BIGINT) AS out_degree, a.handle
FROM ids LEFT JOIN d ON d.id = ids.id LEFT JOIN accounts a ON a.account_id = ids.id
"""


def _rank_rounds_sql(rounds: int) -> str:
    """PageRank unrolled into one CTE per round, for tests."""
    ctes = [
        f"e AS ({FOLLOW_EDGES_SQL})",
        "d AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src)",
        "c AS (SELECT 1.0::DOUBLE / count(*) AS init FROM d)",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "r0 AS MATERIALIZED (SELECT v.id, c.init AS rank FROM v, c)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"""r{i} AS MATERIALIZED (
  SELECT r.id, CASE WHEN m.msg IS NULL THEN r.rank
                    ELSE 0.15::DOUBLE * c.init + 0.85::DOUBLE * m.msg END AS rank
  FROM r{i - 1} r CROSS JOIN c
  LEFT JOIN (SELECT e.dst AS id, sum(p.rank / d.n) AS msg
             FROM e JOIN d ON d.id = e.src JOIN r{i - 1} p ON p.id = e.src
             GROUP BY e.dst) m ON m.id = r.id)"""
        )
    return "WITH " + ",\n".join(ctes) + "\n"


PAGERANK_SQL = _rank_rounds_sql(10) + (
    "SELECT r10.id, CAST(coalesce(d.n, 0) AS BIGINT) AS degree, r10.rank "
    "FROM r10 LEFT JOIN d ON d.id = r10.id"
)

PAGERANK_TOP30_SQL = (
    f"SELECT id, rank FROM ({PAGERANK_SQL}) ORDER BY rank DESC, id ASC LIMIT 30"
)

PAGERANK_TOP30_LINES_SQL = (
    f"SELECT id, rank, printf('%12d\t%.6f', id, rank) AS line FROM ({PAGERANK_TOP30_SQL})"
)

ONE_ROUND_SQL = _rank_rounds_sql(1) + "SELECT id, rank FROM r1"


def follows_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """Ten-round rank of every account, with the follower-graph normalization."""
    return pagerank.pagerank(edges_of(spark, data_dir), damping, iterations)


def follows_pagerank_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty accounts with the highest ten-round rank."""
    return pagerank.top_ranked(follows_pagerank(spark, data_dir), 30)


def follows_pagerank_top30_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top thirty as formatted lines, written to text in rank order.

    The thirty rows are already one small ordered partition after the top-k,
    so the text file holds exactly the lines in descending rank order; a
    rerun replaces it.  Returns ``(id, rank, line)``.
    """
    top = follows_pagerank_top30(spark, data_dir).select(
        "id", "rank", format_rank_line("id", "rank").alias("line")
    )
    top = top.coalesce(1).sortWithinPartitions(F.col("rank").desc(), F.col("id").asc())
    out = out_dir or job_dir(spark, "pagerank_top30", input_key(data_dir))
    sinks.write_lines(top, F.col("line"), out)
    return top


def follows_one_rank_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of rank messages applied: receivers update, others keep init."""
    return pagerank.one_round_update(edges_of(spark, data_dir))


def follows_inverse_degree_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge sends 1/outdeg(source); the sum arriving at each target."""
    return graph.inverse_degree_messages(edges_of(spark, data_dir))


def follows_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow edge with weight 1/outdeg(follower); topology unchanged."""
    return graph.transition_weights(edges_of(spark, data_dir))


def follows_vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table from accounts and edges: out-degree and handle, with defaults."""
    return graph.vertex_table(edges_of(spark, data_dir), tables.accounts(spark, data_dir))


def vertex_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both graph jobs run through the general vertex-program loop.

    ``(graph, id, value)``: the follower-graph rank (``graph = 'follows'``)
    and the weighted shortest-path distance (``graph = 'weighted_edges'``).
    """
    ranks = message_loop.pagerank_program(edges_of(spark, data_dir)).select(
        F.lit("follows").alias("graph"), "id", F.col("rank").alias("value")
    )
    dists = message_loop.shortest_paths_program(weighted_edges_of(spark, data_dir)).select(
        F.lit("weighted_edges").alias("graph"), "id", F.col("distance").alias("value")
    )
    return ranks.unionByName(dists)
