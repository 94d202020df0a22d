"""A general vertex-program loop over DataFrames (bulk-synchronous rounds).

The caller supplies three plain Python functions that build Spark Columns,
so the whole loop runs as JVM expressions inside joins and aggregations:

* ``update(state, msg) -> {column: Column}``: new values of state columns,
  given ``state`` (a function from a state column name to its Column) and
  the merged message;
* ``send(src, edge, dst) -> Column``: the message an edge carries, or NULL
  for none; ``src``/``dst`` map a state column name to the endpoint's value
  and ``edge`` maps an edge column name to its value;
* ``merge(Column) -> Column``: an aggregate that combines messages, such as
  ``F.sum`` or ``F.min``.

Rounds follow the usual bulk-synchronous rules: ``update`` is first applied
to every vertex with the initial message; then each round every *active*
edge (one whose source or target received a message in the round before;
all edges in the first round) sends, messages are merged per target, and
only the receivers update.  The loop ends when no edge sends or after
``max_iter`` rounds.  The vertex state is checkpointed every round.

While few vertices are active, their ids are broadcast to pick their edges, and
only those meet the state; the others are neither joined nor shuffled.

An endpoint with very many edges is split: its edges are dealt out over several
parts and its state is copied once per part, so they never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.operators.degree import out_degree, vertex_ids
from graphloom.operators.graph import split_keys
from graphloom.operators.shortest_paths import NoConvergence, initial_distances
from graphloom.session import cut_lineage, cut_lineage_counting, discard

Getter = Callable[[str], Column]

#: Up to this many active vertices, 8 MB of ids, are broadcast.
MOST_BROADCAST = 1_000_000

_ACTIVE = "_active"
_MSG = "_msg"


def message_loop(
    vertices: DataFrame,
    edges: DataFrame,
    initial_msg: Column,
    update: Callable[[Getter, Column], dict[str, Column]],
    send: Callable[[Getter, Getter, Getter], Column],
    merge: Callable[[Column], Column],
    max_iter: int = 20,
    must_end: bool = False,
) -> DataFrame:
    """Run the loop; ``vertices`` is ``(id, ...state)``, ``edges`` ``(src, dst, ...)``.

    Returns the final vertex state with the same columns as ``vertices``.  With
    ``must_end``, raises :class:`NoConvergence` if edges still send after
    ``max_iter`` rounds.
    """
    sources, targets = (cut_lineage(split_keys(edges, key), "split-endpoints") for key in ("src", "dst"))
    edges = cut_lineage(_parted(_parted(edges, sources, "src", "dst"), targets, "dst", "src"), "parted-edges")
    state_cols = [c for c in vertices.columns if c != "id"]

    def apply_update(df: DataFrame, msg: Column, where: Column) -> DataFrame:
        changes = update(lambda name: F.col(name), msg)
        cols = [F.col("id")]
        for name in state_cols:
            if name in changes:
                cols.append(F.when(where, changes[name]).otherwise(F.col(name)).alias(name))
            else:
                cols.append(F.col(name))
        return df.select(*cols, where.alias(_ACTIVE))

    state = cut_lineage(apply_update(vertices, initial_msg, F.lit(True)), "vertex_program")
    rounds, sending = 0, edges
    while rounds < max_iter + must_end:
        src_side = state.select(
            F.col("id").alias("src"),
            *[F.col(c).alias(f"_s_{c}") for c in state_cols],
            F.col(_ACTIVE).alias("_s_active"),
        )
        dst_side = state.select(
            F.col("id").alias("dst"),
            *[F.col(c).alias(f"_d_{c}") for c in state_cols],
            F.col(_ACTIVE).alias("_d_active"),
        )
        asked = []
        message = send(
            lambda name: F.col(f"_s_{name}"),
            lambda name: F.col(name),
            lambda name: asked.append(name) or F.col(f"_d_{name}"),
        )
        sent = sending.join(_copied(src_side, sources, "src"), ["src", "_src_part"])
        if asked:
            triplets = sent.join(_copied(dst_side, targets, "dst"), ["dst", "_dst_part"])
            merged = _merged(triplets.where(F.col("_s_active") | F.col("_d_active")), message, merge)
        else:
            merged = _merged_by_target(sent, message, merge, state)
        joined = state.drop(_ACTIVE).join(merged, "id", "left")
        previous = state
        state, receivers = cut_lineage_counting(
            apply_update(joined, F.col(_MSG), F.col(_MSG).isNotNull()),
            F.col(_ACTIVE),
            "vertex_program",
        )
        discard(previous)
        rounds += 1
        if receivers == 0:
            break
        if rounds > max_iter:
            raise NoConvergence(f"edges still send messages after {max_iter} rounds")
        active = state.where(_ACTIVE).select("id")
        sending = edges_of_few(edges, active) if receivers <= MOST_BROADCAST else edges
    return state.drop(_ACTIVE)


def _merged(triplets: DataFrame, message: Column, merge: Callable[[Column], Column]) -> DataFrame:
    messages = triplets.select(F.col("dst").alias("id"), message.alias(_MSG)).where(F.col(_MSG).isNotNull())
    return messages.groupBy("id").agg(merge(F.col(_MSG)).alias(_MSG))


def _merged_by_target(sent: DataFrame, message: Column, merge: Callable[[Column], Column], state: DataFrame) -> DataFrame:
    """Merged messages that do not depend on the target, whose state the edges then need not meet.

    An active target takes all messages, any other only those of active
    sources.  So both are merged, and the target chooses.
    """
    messages = sent.select(F.col("dst").alias("id"), message.alias(_MSG), "_s_active").where(F.col(_MSG).isNotNull())
    both = messages.groupBy("id").agg(
        merge(F.col(_MSG)).alias("_all"),
        merge(F.when(F.col("_s_active"), F.col(_MSG))).alias("_news"),
        F.bool_or("_s_active").alias("_any_news"),
    )
    chosen = F.when(F.col(_ACTIVE), F.col("_all")).when(F.col("_any_news"), F.col("_news"))
    return both.join(state.select("id", _ACTIVE), "id").select("id", chosen.alias(_MSG))


def edges_of_few(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The edges that begin or end at one of a few ``vertices``, found without a shuffle."""
    near = edges
    for end in ("src", "dst"):
        marked = vertices.select(F.col("id").alias(end), F.lit(True).alias(f"_{end}_near"))
        near = near.join(F.broadcast(marked), end, "left")
    return near.where("_src_near or _dst_near").select(edges.columns)


def _parted(edges: DataFrame, split: DataFrame, key: str, other: str) -> DataFrame:
    """Edges with the part of their ``key`` endpoint that they belong to."""
    part = F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1))).cast("int")
    return edges.join(F.broadcast(split), key, "left").withColumn(f"_{key}_part", part).drop("parts")


def _copied(side: DataFrame, split: DataFrame, key: str) -> DataFrame:
    """Vertex rows, once for each part of a split endpoint."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return side.join(F.broadcast(split), key, "left").withColumn(f"_{key}_part", F.explode(parts)).drop("parts")


def pagerank_program(edges: DataFrame, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """The follower-graph rank written as a vertex program: ``(id, degree, rank)``."""
    deg = out_degree(edges)
    n_sources = deg.count()
    if n_sources == 0:
        return edges.sparkSession.createDataFrame([], "id bigint, degree bigint, rank double")
    init = 1.0 / n_sources
    vertices = (
        vertex_ids(edges)
        .join(deg, "id", "left")
        .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), F.lit(init).alias("rank"))
    )
    result = message_loop(
        vertices,
        edges,
        initial_msg=F.lit(init),
        update=lambda state, msg: {"rank": F.lit((1 - damping) * init) + F.lit(damping) * msg},
        send=lambda src, edge, dst: F.when(src("degree") > 0, src("rank") / src("degree")),
        merge=F.sum,
        max_iter=iterations,
    )
    return result.select("id", "degree", "rank")


def shortest_paths_program(edges: DataFrame, source: int | None = None, max_iter: int | None = None) -> DataFrame:
    """Weighted shortest paths written as a vertex program: ``(id, distance)``.

    Unreached vertices carry +infinity inside the loop and NULL outside it.
    Raises :class:`NoConvergence` if distances still improve after ``max_iter``
    rounds, by default as many as there are vertices.
    """
    inf = F.lit(float("inf"))
    vertices = initial_distances(edges, source).select(
        "id", F.coalesce("distance", inf).alias("distance")
    )
    result = message_loop(
        vertices,
        edges.select("src", "dst", "weight"),
        initial_msg=inf,
        update=lambda state, msg: {"distance": F.least(state("distance"), msg)},
        send=lambda src, edge, dst: F.when(
            src("distance") + edge("weight") < dst("distance"),
            src("distance") + edge("weight"),
        ),
        merge=F.min,
        max_iter=vertices.count() if max_iter is None else max_iter,
        must_end=True,
    )
    return result.select(
        "id", F.when(F.col("distance") < inf, F.col("distance")).alias("distance")
    )
