"""Breadth-first analyses of the follower graph: hop distances from seeds.

Seeds default to the two smallest follower ids among edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import traversal
from graphloom.operators.graph import chunked_adjacency_lists
from graphloom.plans.follower_stats import FOLLOW_EDGES_SQL, edges_of
from graphloom.session import input_key, job_dir
from graphloom.sources import sinks, staging
from graphloom.sources.tables import table_path

SEEDS_SQL = f"SELECT DISTINCT src AS id FROM ({FOLLOW_EDGES_SQL}) ORDER BY id LIMIT 2"

VERTICES_SQL = f"SELECT src AS id FROM ({FOLLOW_EDGES_SQL}) UNION SELECT dst FROM ({FOLLOW_EDGES_SQL})"

SEED_DISTANCES_SQL = f"""
SELECT v.id, CASE WHEN s.id IS NULL THEN NULL ELSE 0 END::INTEGER AS distance
FROM ({VERTICES_SQL}) v LEFT JOIN ({SEEDS_SQL}) s ON s.id = v.id
"""

FOLLOWER_STATE_SQL = f"""
SELECT f.id, CASE WHEN s.id IS NULL THEN NULL ELSE 0 END::INTEGER AS distance
FROM (SELECT DISTINCT src AS id FROM ({FOLLOW_EDGES_SQL})) f LEFT JOIN ({SEEDS_SQL}) s ON s.id = f.id
"""

OFFERS_SQL = f"""
SELECT e.dst AS id, (st.distance + 1)::INTEGER AS distance
FROM ({FOLLOWER_STATE_SQL}) st JOIN ({FOLLOW_EDGES_SQL}) e ON e.src = st.id
WHERE st.distance IS NOT NULL
"""

RELAX_ONCE_SQL = f"""
SELECT id, min(distance)::INTEGER AS distance
FROM (SELECT * FROM ({FOLLOWER_STATE_SQL}) UNION ALL SELECT * FROM ({OFFERS_SQL}))
GROUP BY id
"""

REACHED_SQL = f"SELECT id, distance FROM ({RELAX_ONCE_SQL}) WHERE distance IS NOT NULL"

STATE_WITH_EDGES_SQL = f"""
SELECT e.src, sd.distance, e.dst FROM ({FOLLOW_EDGES_SQL}) e JOIN ({SEED_DISTANCES_SQL}) sd ON sd.id = e.src
"""

UNION_STATE_OFFERS_SQL = f"SELECT * FROM ({FOLLOWER_STATE_SQL}) UNION ALL SELECT * FROM ({OFFERS_SQL})"

MERGE_WITH_LISTS_SQL = f"""
WITH st AS (
  SELECT f.id, f.distance, a.following
  FROM ({FOLLOWER_STATE_SQL}) f
  JOIN (SELECT src AS id, list_sort(list(dst)) AS following FROM ({FOLLOW_EDGES_SQL}) GROUP BY src) a
    ON a.id = f.id)
SELECT id, min(distance)::INTEGER AS distance, max(following) AS following
FROM (SELECT id, distance, following FROM st
      UNION ALL SELECT id, distance, NULL FROM ({OFFERS_SQL}))
GROUP BY id
"""

BFS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({FOLLOW_EDGES_SQL})),
walk(id, d) AS (
  SELECT id, 0 FROM ({SEEDS_SQL})
  UNION
  SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 5
)
SELECT id, min(d)::INTEGER AS distance FROM walk GROUP BY id
"""


def follows_seed_distances(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """Every vertex with distance 0 for seeds and NULL otherwise."""
    return traversal.seed_distances(edges_of(spark, data_dir), seeds)


def follows_relax_once(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """One relaxation round from the seed state."""
    return traversal.relax_once(edges_of(spark, data_dir), seeds)


def follows_reached_after_one_round(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None, below: int | None = None
) -> DataFrame:
    """Vertices with a known distance after one round, optionally below a bound."""
    return traversal.reached(follows_relax_once(spark, data_dir, seeds), below)


def follows_state_on_edges(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """Each follower's seed distance attached to each of its out-edges."""
    edges = edges_of(spark, data_dir)
    return traversal.seeds_on_edges(edges, seeds)


def follows_neighbor_offers(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """Distance offers from reached followers to every listed account."""
    return traversal.explode_offers(edges_of(spark, data_dir), seeds)


def follows_state_and_offers(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """Bag union of the follower state and its offers."""
    edges = edges_of(spark, data_dir)
    return traversal.union_state_offers(
        traversal.follower_state(edges, seeds), traversal.explode_offers(edges, seeds)
    )


def follows_merged_state(spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None) -> DataFrame:
    """Least distance per vertex after one merge, carrying following lists."""
    return traversal.merge_with_lists(edges_of(spark, data_dir), seeds)


def follows_bfs(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] | None = None, max_hops: int = 5
) -> DataFrame:
    """Fewest hops (at most ``max_hops``) from any seed to every reachable account."""
    return traversal.bfs(edges_of(spark, data_dir), seeds, max_hops)


BFS_STATE = "id bigint, distance int, frontier boolean"


def follows_bfs_job(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] | None = None,
    max_hops: int = 5,
    out_dir: str | None = None,
    max_chunk: int = 4096,
) -> DataFrame:
    """The whole BFS job, from the follow table to tab-separated text.

    1. Build bounded adjacency-list chunks and stage them (round 0 input).
    2. Each round: explode the frontier's lists into offers, keep targets
       not yet reached, stage the new state in its own round folder and mark
       it complete.
    3. A rerun with the same parameters resumes an unfinished run after its last
       complete round.  After a finished run, or with other input files, it
       starts afresh.
    4. Write reached vertices as ``id<TAB>distance`` and return them read back.
    """
    edges = edges_of(spark, data_dir)
    seed_key = "default" if seeds is None else "-".join(str(int(s)) for s in sorted(seeds))
    base = out_dir or job_dir(spark, "bfs_job", input_key(data_dir, seed_key, max_hops, max_chunk))
    lists_path = f"{base}/adjacency"
    rounds = f"{base}/rounds"
    run = staging.current_run(spark, base, table_path(data_dir, "follows"))
    last = staging.last_complete_round(spark, rounds, run)
    if last is None:
        lists = staging.stage(chunked_adjacency_lists(edges, max_chunk), lists_path)
        start = traversal.seeds_in_graph(edges, seeds).select(
            "id", F.lit(0).alias("distance"), F.lit(True).alias("frontier")
        )
        state = staging.stage_round(start, rounds, 0, run)
        last = 0
    else:
        lists = spark.read.parquet(lists_path)
        state = staging.read_round(spark, rounds, last, BFS_STATE)
    for hop in range(last + 1, max_hops + 1):
        if state.where("frontier").isEmpty():
            break
        frontier = state.where("frontier").select("id", "distance")
        offers = traversal.offers_from_lists(frontier, lists).select("id").distinct()
        new = offers.join(state.select("id"), "id", "left_anti").select(
            "id", F.lit(hop).alias("distance"), F.lit(True).alias("frontier")
        )
        nxt = state.select("id", "distance", F.lit(False).alias("frontier")).unionByName(new)
        state = staging.stage_round(nxt.select("id", F.col("distance").cast("int"), "frontier"), rounds, hop, run)
    result = state.select("id", F.col("distance").cast("int").alias("distance"))
    out = f"{base}/output"
    sinks.write_delimited(result, out, sep="\t")
    staging.finish_run(spark, base, run)
    return sinks.read_delimited_output(spark, out, "id bigint, distance int", "\t")


def follows_adjacency_chunks(spark: SparkSession, data_dir: str, max_chunk: int = 4096) -> DataFrame:
    """Adjacency lists cut into chunks of at most about ``max_chunk`` entries."""
    return chunked_adjacency_lists(edges_of(spark, data_dir), max_chunk)
