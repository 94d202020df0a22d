"""Ten-round damped rank with the normalization the follower jobs use.

Not the textbook PageRank, so no library version can stand in:

* ``N`` counts vertices with at least one out-edge and ``init = 1 / N``;
* every vertex, sinks included, starts at ``init``;
* each round a vertex with an in-edge takes
  ``(1 - d) * init + d * sum(rank(u) / outdeg(u))`` over its in-edges,
  using the previous round's ranks, repeats and self-loops counting;
* a vertex with no in-edge receives nothing and keeps ``init``;
* rank held by sinks is not passed on and nothing is renormalized.

Each round is one join of per-source shares to the spread edges (which stay
partitioned and cached across rounds, so only the vertex-sized side is
shuffled), one partially-combined sum per target, and one join back to the
vertex table.  Edges are deliberately not laid out by target: a celebrity
followed by a third of all accounts would then sit in one partition, while
partial sums keep it to one row per task.  The vertex state is checkpointed every round, which keeps the
plan from growing and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import DEFAULT_TARGETS_PER_BUCKET, SpreadEdges
from graphloom.session import cut_lineage, discard


TIE = 1e-9


def _vertex_state(spread: SpreadEdges) -> DataFrame:
    """``(id, outdeg, n_salt)`` for every endpoint; sinks get 0 and 1."""
    targets = spread.pairs.select(F.col("dst").alias("id")).distinct()
    return (
        targets.join(spread.sources, "id", "full")
        .select(
            "id",
            F.coalesce("outdeg", F.lit(0)).cast("bigint").alias("outdeg"),
            F.coalesce("n_salt", F.lit(1)).alias("n_salt"),
        )
    )


def _rank_round(spread: SpreadEdges, state: DataFrame, base: float, damping: float) -> DataFrame:
    """One round: receivers take ``base + damping * sum of shares``."""
    shares = state.where(F.col("outdeg") > 0).select(
        "id", "n_salt", (F.col("rank") / F.col("outdeg")).alias("share")
    )
    received = (
        spread.send(shares, "share")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("msg").alias("msg"))
    )
    return state.join(received, "id", "left").select(
        "id",
        "outdeg",
        "n_salt",
        F.when(F.col("msg").isNotNull(), F.lit(base) + F.lit(damping) * F.col("msg"))
        .otherwise(F.col("rank"))
        .alias("rank"),
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
    targets_per_bucket: int = DEFAULT_TARGETS_PER_BUCKET,
    steps_per_write: int = 1,
) -> DataFrame:
    """``(id, degree, rank)`` for every endpoint of ``edges`` after the rounds.

    ``degree`` is the out-degree (0 for sinks).  No edges: no rows.
    ``steps_per_write`` rounds can be planned together and written once;
    every round touches all edges, so on large graphs one round per write is
    faster (a planned-through round would be partly recomputed).
    """
    spread = SpreadEdges.build(
        edges, targets_per_bucket=targets_per_bucket, persist=True
    )
    n_sources = spread.sources.count()
    schema = "id bigint, degree bigint, rank double"
    if n_sources == 0:
        spread.unpersist()
        return edges.sparkSession.createDataFrame([], schema)
    init = 1.0 / n_sources
    base = (1.0 - damping) * init
    state = cut_lineage(
        _vertex_state(spread).withColumn("rank", F.lit(init))
    )
    done = 0
    while done < iterations:
        steps = min(max(1, steps_per_write), iterations - done)
        planned = state
        for _ in range(steps):
            planned = _rank_round(spread, planned, base, damping)
        previous = state
        state = cut_lineage(planned, "rank")
        discard(previous)
        done += steps
    spread.unpersist()
    return state.select("id", F.col("outdeg").alias("degree"), "rank")


def one_round_update(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(id, rank)`` after a single round from ``init``: receivers update,
    the others keep ``init``.  Equal to :func:`pagerank` with one iteration."""
    return pagerank(edges, damping=damping, iterations=1).select("id", "rank")


def top_ranked(ranks: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` highest ranks, ties to the lower id (``id, rank``).

    Sums in another order differ in their last digits, so ranks within
    ``TIE`` of the k-th highest, relatively, count as equal to it.
    """
    by_rank = F.col("rank").desc(), F.col("id").asc()
    last = ranks.orderBy(*by_rank).limit(k).agg(F.min("rank").alias("last"))
    above = F.col("rank") > F.col("last") * (1 + TIE)
    return (
        ranks.join(F.broadcast(last), F.col("rank") >= F.col("last") * (1 - TIE))
        .orderBy(above.desc(), "id")
        .limit(k)
        .orderBy(*by_rank)
        .select("id", "rank")
    )
