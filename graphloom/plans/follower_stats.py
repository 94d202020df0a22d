"""Degree statistics and reports over the follower graph (table ``follows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import format_tuple
from graphloom.operators import degree, graph
from graphloom.session import input_key, job_dir
from graphloom.sources import catalog, sinks, staging, tables
from graphloom.sources.edges import follow_edges

FOLLOW_EDGES_SQL = (
    "SELECT follower_id AS src, id AS dst FROM follows "
    "WHERE id IS NOT NULL AND follower_id IS NOT NULL"
)

DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, CAST(count(*) AS BIGINT) AS num_users
FROM (SELECT src, CAST(count(*) AS BIGINT) AS degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY src)
GROUP BY degree
"""

IN_DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, CAST(count(*) AS BIGINT) AS num_users
FROM (SELECT dst, CAST(count(*) AS BIGINT) AS degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY dst)
GROUP BY degree
"""

OUT_DEGREE_SQL = f"""
SELECT src AS id, CAST(count(*) AS BIGINT) AS degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY src
"""

COUNT_DISTINCT_SOURCES_SQL = f"""
SELECT CAST(count(DISTINCT src) AS BIGINT) AS n FROM ({FOLLOW_EDGES_SQL})
"""

GRAPH_PROFILE_SQL = f"""
WITH e AS ({FOLLOW_EDGES_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
s AS (SELECT DISTINCT src AS id FROM e),
t AS (SELECT DISTINCT dst AS id FROM e)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM e) AS edges,
  (SELECT CAST(count(*) AS BIGINT) FROM v) AS vertices,
  (SELECT CAST(count(*) AS BIGINT) FROM s) AS sources,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE id NOT IN (SELECT id FROM s)) AS sinks,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE id NOT IN (SELECT id FROM t)) AS unfollowed,
  (SELECT CAST(count(*) AS BIGINT) FROM e)
    - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT src, dst FROM e)) AS repeated_edges,
  (SELECT CAST(count(*) AS BIGINT) FROM e WHERE src = dst) AS self_loops,
  (SELECT CAST(coalesce(max(c), 0) AS BIGINT)
     FROM (SELECT count(*) AS c FROM e GROUP BY src)) AS max_out_degree
"""

TOP_FOLLOWERS_SQL = f"""
SELECT id, degree FROM ({OUT_DEGREE_SQL}) ORDER BY degree DESC, id ASC LIMIT 30
"""

VERTEX_SET_SQL = f"""
SELECT src AS id FROM ({FOLLOW_EDGES_SQL}) UNION SELECT dst FROM ({FOLLOW_EDGES_SQL})
"""

HISTOGRAM_LINES_SQL = f"""
SELECT degree, '(' || degree || ',' || num_users || ')' AS line FROM ({DEGREE_HISTOGRAM_SQL})
"""

LIST_SIZES_SQL = f"""
SELECT src AS id, CAST(count(*) AS INTEGER) AS list_size FROM ({FOLLOW_EDGES_SQL}) GROUP BY src
"""

ADJACENCY_LIST_SQL = f"""
SELECT src AS id, list_sort(list(dst)) AS following FROM ({FOLLOW_EDGES_SQL}) GROUP BY src
"""

TOP_FOLLOWERS_WITH_HANDLES_SQL = f"""
SELECT t.id, t.degree, a.handle
FROM ({TOP_FOLLOWERS_SQL}) t LEFT JOIN accounts a ON a.account_id = t.id
"""

PROJECTED_FOLLOWS_SQL = "SELECT follower_id AS src, id AS dst, 1 AS one FROM follows"


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` edges of the follower graph."""
    return follow_edges(tables.follows(spark, data_dir))


def follows_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts follow exactly d accounts, for each d."""
    return degree.degree_histogram(edges_of(spark, data_dir))


def follows_in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts have exactly d followers, for each d."""
    return degree.in_degree_histogram(edges_of(spark, data_dir))


def follows_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts each follower follows (repeats and self-loops count)."""
    return degree.out_degree(edges_of(spark, data_dir))


def follows_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of accounts that follow at least one account."""
    return degree.count_distinct_sources(edges_of(spark, data_dir))


def follows_distinct_followers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the same count, well inside 5% error."""
    return degree.approx_distinct_sources(edges_of(spark, data_dir))


def follows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge, vertex, source, sink, repeat and self-loop counts, max out-degree."""
    return degree.graph_profile(edges_of(spark, data_dir))


def follows_top_followers(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k accounts following the most accounts, ties to the lower id."""
    return degree.top_sources(edges_of(spark, data_dir), k)


def follows_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account at either end of a follow edge."""
    return degree.vertex_ids(edges_of(spark, data_dir))


def follows_histogram_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degree histogram in ascending degree order across the whole result."""
    return follows_degree_histogram(spark, data_dir).orderBy("degree")


def follows_histogram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram rows rendered as tuple text, e.g. ``(2,15)``."""
    hist = follows_degree_histogram(spark, data_dir)
    return hist.select("degree", format_tuple("degree", "num_users").alias("line"))


def follows_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each follower's following list.

    The size of a collected list equals the number of rows collected, so it
    is counted without ever building the list.
    """
    return degree.out_degree(edges_of(spark, data_dir)).select(
        "id", F.col("degree").cast("int").alias("list_size")
    )


def follows_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follower's followed accounts, ascending, repeats kept."""
    return graph.adjacency_lists(edges_of(spark, data_dir))


def follows_top_followers_with_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 biggest followers with their account handles (NULL if unknown).

    The top 30 are found first; only the matching account rows are then
    fetched with a semi-join against those 30 ids, so the accounts table is
    filtered where it is scanned instead of being shuffled.
    """
    top = follows_top_followers(spark, data_dir, 30)
    accounts = tables.accounts(spark, data_dir).select(
        F.col("account_id").alias("id"), "handle"
    )
    handles = accounts.join(F.broadcast(top.select("id")), "id", "left_semi")
    return top.join(F.broadcast(handles), "id", "left").select("id", "degree", "handle")


def follows_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follows row as ``(src, dst, one)``, NULLs and repeats included."""
    return tables.follows(spark, data_dir).select(
        F.col("follower_id").alias("src"), F.col("id").alias("dst"), F.lit(1).alias("one")
    )


def follows_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows as directed edges follower -> followed."""
    return edges_of(spark, data_dir)


FOLLOW_RELATIONS_SQL = """
WITH r AS (
  SELECT follower_id, id, min(followed_at) AS first_followed_at, max(followed_at) AS last_followed_at,
         count(*) AS deliveries
  FROM follows WHERE id IS NOT NULL AND follower_id IS NOT NULL GROUP BY follower_id, id)
SELECT r.*, back.id IS NOT NULL AS mutual
FROM r LEFT JOIN r back ON back.follower_id = r.id AND back.id = r.follower_id
"""


def follow_relations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per follow relation, from events that can be delivered repeatedly.

    Both directions of a pair share a key and are at most two rows, so they
    find each other without a join.  Replaces the table and returns it.
    """
    events = tables.follows(spark, data_dir).where("id is not null and follower_id is not null")
    relations = events.groupBy("follower_id", "id").agg(
        F.min("followed_at").alias("first_followed_at"),
        F.max("followed_at").alias("last_followed_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    pairs = relations.groupBy(F.least("follower_id", "id").alias("low"), F.greatest("follower_id", "id").alias("high"))
    both = pairs.agg(F.collect_list(F.struct(*relations.columns)).alias("directions"))
    mutual = (F.size("directions") == 2) | (F.col("low") == F.col("high"))
    table = both.select(F.explode("directions").alias("r"), mutual.alias("mutual")).select("r.*", "mutual")
    return staging.stage(table, out_dir or job_dir(spark, "follow_relations", input_key(data_dir)))


EDGE_COUNTS_VIEW = "follower_edge_counts"


def follows_histogram_through_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degree histogram queried through a named per-follower count view.

    The view is SQL over the table's path, so a later query lists the files
    anew and sees rows that were added since.  The histogram is an ordinary
    query on the view, which Catalyst plans as one two-stage aggregation.
    """
    path = tables.table_path(data_dir, "follows").replace("`", "``")
    catalog.create_view(
        spark,
        EDGE_COUNTS_VIEW,
        f"SELECT follower_id, count(*) AS edge_count FROM parquet.`{path}` "
        "WHERE id IS NOT NULL AND follower_id IS NOT NULL GROUP BY follower_id",
    )
    return spark.sql(
        f"SELECT edge_count AS degree, count(*) AS num_users FROM {EDGE_COUNTS_VIEW} "
        "GROUP BY edge_count"
    )


def follows_histogram_written_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histogram as headerless tab-separated files, read it back."""
    out = job_dir(spark, "degree_histogram_tsv", input_key(data_dir))
    sinks.write_delimited(follows_degree_histogram(spark, data_dir), out, sep="\t")
    return sinks.read_delimited_output(spark, out, "degree bigint, num_users bigint", "\t")


def follows_adjacency_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage adjacency lists as an intermediate (one folder per round), read back."""
    base = job_dir(spark, "adjacency_stage", input_key(data_dir))
    return staging.stage_round(follows_adjacency_lists(spark, data_dir), base, 0)


STREAM_DEGREES_SQL = f"""
SELECT src AS follower_id, CAST(count(*) AS BIGINT) AS degree FROM ({FOLLOW_EDGES_SQL}) GROUP BY src
"""
