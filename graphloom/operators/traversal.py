"""Breadth-first traversal: seeds, one relaxation round, and bounded BFS.

Distances are hop counts from the nearest seed.  "Unreached" is NULL, never a
sentinel number, so no arithmetic can overflow.  Every traversal keeps a
frontier (the vertices reached in the last round) and only the frontier sends
offers, so a round costs the out-edges of new vertices, not of the whole
graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.degree import vertex_ids
from graphloom.operators.graph import (
    DEFAULT_TARGETS_PER_BUCKET,
    SpreadEdges,
    adjacency_lists,
    chunked_adjacency_lists,
)
from graphloom.session import cut_lineage_counting, discard

DISTANCE = "int"


def seed_frame(
    spark: SparkSession, edges: DataFrame, seeds: Sequence[int] | None, default_count: int = 2
) -> DataFrame:
    """``(id)`` of the seed ids; by default the smallest source ids.

    Explicit seeds are a short list held by the caller.  The default picks
    the ``default_count`` smallest sources with a top-k, never a full sort.
    """
    if seeds is None:
        return (
            edges.select(F.col("src").alias("id"))
            .distinct()
            .orderBy("id")
            .limit(default_count)
        )
    return spark.createDataFrame([(int(s),) for s in seeds], "id bigint").distinct()


def seeds_in_graph(edges: DataFrame, seeds: Sequence[int] | None) -> DataFrame:
    """The seeds that are endpoints of some edge; absent seeds are ignored.

    The seed set is bounded by the caller's list (or the default count), so
    it is broadcast; the endpoints of the hot vertices are never shuffled for
    it.
    """
    seed_ids = F.broadcast(seed_frame(edges.sparkSession, edges, seeds))
    sources = edges.select(F.col("src").alias("id"))
    targets = edges.select(F.col("dst").alias("id"))
    return (
        sources.join(seed_ids, "id", "left_semi")
        .unionByName(targets.join(seed_ids, "id", "left_semi"))
        .distinct()
    )


def seed_distances(edges: DataFrame, seeds: Sequence[int] | None = None) -> DataFrame:
    """``(id, distance)`` for every vertex: 0 for seeds, NULL for the rest."""
    marked = F.broadcast(
        seeds_in_graph(edges, seeds).select("id", F.lit(0).cast(DISTANCE).alias("distance"))
    )
    return vertex_ids(edges).join(marked, "id", "left")


def follower_state(edges: DataFrame, seeds: Sequence[int] | None = None) -> DataFrame:
    """``(id, distance)`` for every source: 0 for seeds, NULL otherwise."""
    marked = F.broadcast(
        seeds_in_graph(edges, seeds).select("id", F.lit(0).cast(DISTANCE).alias("distance"))
    )
    sources = edges.select(F.col("src").alias("id")).distinct()
    return sources.join(marked, "id", "left")


def reached(state: DataFrame, below: int | None = None) -> DataFrame:
    """State rows whose distance is known and, if given, less than ``below``."""
    cond = F.col("distance").isNotNull()
    if below is not None:
        cond = cond & (F.col("distance") < F.lit(below))
    return state.where(cond)


def seeds_on_edges(edges: DataFrame, seeds: Sequence[int] | None = None) -> DataFrame:
    """``(src, distance, dst)``: each source's starting state on its out-edges.

    Only the seeds have a distance, so they alone are sent to the edges, which
    stay where they are.
    """
    marked = F.broadcast(
        seeds_in_graph(edges, seeds).select(F.col("id").alias("src"), F.lit(0).cast(DISTANCE).alias("distance"))
    )
    return edges.join(marked, "src", "left").select("src", "distance", "dst")


def offers_from_lists(state: DataFrame, lists: DataFrame) -> DataFrame:
    """``(id, distance)``: a reached row offers ``distance + 1`` to each entry.

    ``lists`` is ``(id, following)`` or the chunked ``(id, chunk, following)``;
    a target listed twice gets two offers.
    """
    live = reached(state).select("id", "distance")
    return live.join(lists, "id").select(
        F.explode("following").alias("id"),
        (F.col("distance") + 1).cast(DISTANCE).alias("distance"),
    )


def explode_offers(edges: DataFrame, seeds: Sequence[int] | None = None, max_chunk: int = 4096) -> DataFrame:
    """Offers of the starting state through bounded adjacency-list chunks.

    Lists are built for the seeds only, since no other source has an offer.
    """
    live = seeds_in_graph(edges, seeds).select("id", F.lit(0).cast(DISTANCE).alias("distance"))
    sending = edges.join(F.broadcast(live.select(F.col("id").alias("src"))), "src", "left_semi")
    return offers_from_lists(live, chunked_adjacency_lists(sending, max_chunk))


def union_state_offers(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Bag union of state and offers: every row of both, nothing removed."""
    return state.select("id", "distance").unionByName(offers.select("id", "distance"))


def merge_state_offers(state_with_lists: DataFrame, offers: DataFrame) -> DataFrame:
    """``(id, distance, following)``: least distance per vertex, carrying the
    list from the vertex's own state row (NULL when it has none)."""
    rows = state_with_lists.select("id", "distance", "following").unionByName(
        offers.select(
            "id", "distance", F.lit(None).cast("array<bigint>").alias("following")
        )
    )
    return rows.groupBy("id").agg(
        F.min("distance").alias("distance"),
        F.first("following", ignorenulls=True).alias("following"),
    )


def merge_with_lists(edges: DataFrame, seeds: Sequence[int] | None = None) -> DataFrame:
    """One merge step over full adjacency lists, as the list-based job does."""
    state = follower_state(edges, seeds).join(adjacency_lists(edges), "id")
    offers = offers_from_lists(state, chunked_adjacency_lists(edges))
    return merge_state_offers(state, offers)


def relax_once(edges: DataFrame, seeds: Sequence[int] | None = None) -> DataFrame:
    """One relaxation round from the follower state.

    ``(id, distance)`` for every follower and every vertex that receives an
    offer: the least of its state distance and its offers, NULL if it has
    neither.  Only the seeds send, so they are broadcast and no edge is
    shuffled to meet them.
    """
    state = follower_state(edges, seeds)
    live = seeds_in_graph(edges, seeds).select(F.col("id").alias("src"), F.lit(0).alias("distance"))
    offers = edges.join(F.broadcast(live), "src").select(
        F.col("dst").alias("id"), (F.col("distance") + 1).cast(DISTANCE).alias("distance")
    )
    return union_state_offers(state, offers).groupBy("id").agg(
        F.min("distance").alias("distance")
    )


def _bfs_level(spread: SpreadEdges, salts: DataFrame, state: DataFrame, hop: int) -> DataFrame:
    """The reached set after level ``hop``: new targets of the frontier join it."""
    sending = state.where(F.col("frontier") & (F.col("n_salt") > 0)).select("id", "n_salt")
    targets = spread.join_sources(sending).select(F.col("dst").alias("id")).distinct()
    new = (
        targets.join(state.select("id"), "id", "left_anti")
        .join(salts, "id", "left")
        .select(
            "id",
            F.coalesce("n_salt", F.lit(0)).alias("n_salt"),
            F.lit(hop).cast(DISTANCE).alias("distance"),
            F.lit(True).alias("frontier"),
        )
    )
    return state.select("id", "n_salt", "distance", F.lit(False).alias("frontier")).unionByName(new)


def bfs(
    edges: DataFrame,
    seeds: Sequence[int] | None = None,
    max_hops: int = 5,
    targets_per_bucket: int = DEFAULT_TARGETS_PER_BUCKET,
    steps_per_write: int = 2,
) -> DataFrame:
    """``(id, distance)`` for every vertex at most ``max_hops`` from a seed.

    Level-synchronous: level k joins the vertices first reached at level
    k - 1 (the frontier) to their salted, cached out-edge pairs, keeps the
    targets not reached before, and gives them distance k.  ``steps_per_write``
    levels are planned together and the reached set is then written under the
    shared folder, so a lost executor costs little and plans do not grow.
    Unreached vertices have no row; reached sinks do.
    """
    spread = SpreadEdges.build(edges, targets_per_bucket=targets_per_bucket, persist=True)
    salts = spread.sources.select("id", "n_salt")
    can_send = F.col("frontier") & (F.col("n_salt") > 0)
    try:
        state, sending_count = cut_lineage_counting(
            seeds_in_graph(edges, seeds)
            .join(salts, "id", "left")
            .select(
                "id",
                F.coalesce("n_salt", F.lit(0)).alias("n_salt"),
                F.lit(0).cast(DISTANCE).alias("distance"),
                F.lit(True).alias("frontier"),
            ),
            can_send,
            "bfs",
        )
        hop = 0
        while hop < max_hops and sending_count > 0:
            steps = min(max(1, steps_per_write), max_hops - hop)
            planned = state
            for _ in range(steps):
                hop += 1
                planned = _bfs_level(spread, salts, planned, hop)
            previous = state
            state, sending_count = cut_lineage_counting(planned, can_send, "bfs")
            discard(previous)
    finally:
        spread.unpersist()
    return state.select("id", "distance")
