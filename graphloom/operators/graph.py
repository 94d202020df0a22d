"""Graph building blocks on edge DataFrames.

A graph is a pair of DataFrames: edges ``(src, dst[, weight])`` and, where
needed, vertices ``(id, ...)``.  There is no graph object or storage layer;
every operator here is a join or an aggregation that Catalyst plans.

Skew.  One source may own a large share of all edges (a follower of
everything) and one target may receive a large share (a celebrity).  Targets
are handled by aggregating messages partially before the shuffle.  Sources
are handled by :class:`SpreadEdges`, which splits the out-edges of a
high-fan-out source over several salt buckets, so that joining per-source
values to edges never sends one source's edges to a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.degree import out_degree
from graphloom.session import cut_lineage

# Distinct targets of one source that a single salt bucket may hold.
DEFAULT_TARGETS_PER_BUCKET = 20_000

# Below this many edges the cached edge table has one partition, because task
# overhead outweighs the work; above it every core gets a share.
EDGES_WORTH_SPREADING = 100_000

# Edges per partition (about 25 MB of rows) as far as the session's number of
# shuffle partitions allows.
PAIRS_PER_PARTITION = 1_000_000

# At most this many sources are split into salt buckets; the split-source
# table is therefore small enough to broadcast whatever the graph's size.
MAX_SPLIT_SOURCES = 100_000


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, following)``: each source's targets, ascending, repeats kept.

    One row holds a whole source's list, so a source with billions of edges
    makes a row too large for one task; traversals use
    :func:`chunked_adjacency_lists` instead.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("following")
    )


def chunked_adjacency_lists(
    edges: DataFrame, max_chunk: int = 4096
) -> DataFrame:
    """``(id, chunk, following)``: adjacency lists cut into bounded pieces.

    A source with degree d gets ``ceil(d / max_chunk)`` chunks; an edge goes
    to the chunk its target hashes to, so all copies of a repeated edge share
    a chunk and every chunk holds about ``max_chunk`` entries.  No row or task
    has to hold a whole hot source.
    """
    deg = cut_lineage(
        out_degree(edges).select(
            F.col("id").alias("src"),
            F.ceil(F.col("degree") / F.lit(max_chunk)).cast("int").alias("n_chunks"),
        ),
        "chunk-counts",
    )
    tagged = edges.join(deg, "src").select(
        "src",
        "dst",
        F.pmod(F.xxhash64("dst"), F.col("n_chunks")).cast("int").alias("chunk"),
    )
    # Without this the aggregate would reuse the join's layout by source alone
    # and build all chunks of a hot source in one task.
    return tagged.repartition("src", "chunk").groupBy(F.col("src").alias("id"), "chunk").agg(
        F.sort_array(F.collect_list("dst")).alias("following")
    )


def transition_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` per edge with weight ``1 / outdeg(src)``.

    The topology is unchanged: one row per input edge, repeats kept.  The
    degrees are written first: a join of two scans is one whose partitions
    adaptive execution can split when a source is hot.
    """
    deg = cut_lineage(out_degree(edges).select(F.col("id").alias("src"), "degree"), "out-degrees")
    return edges.join(deg, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("degree")).alias("weight")
    )


def endpoint_handles(
    edges: DataFrame, accounts: DataFrame, handle_col: str = "handle"
) -> DataFrame:
    """Attach both endpoints' handles: ``(src, dst, weight, src_handle, dst_handle)``."""
    names = accounts.select(
        F.col("account_id").alias("_aid"), F.col(handle_col).alias("_handle")
    )
    src_names = names.select(
        F.col("_aid").alias("src"), F.col("_handle").alias("src_handle")
    )
    dst_names = names.select(
        F.col("_aid").alias("dst"), F.col("_handle").alias("dst_handle")
    )
    return (
        edges.join(src_names, "src", "left")
        .join(dst_names, "dst", "left")
        .select("src", "dst", "weight", "src_handle", "dst_handle")
    )


def vertex_table(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(id, out_degree, handle)`` for every account and every edge endpoint.

    One union followed by one aggregation, with no join: each edge reports
    its source with one out-edge and its target with none, each account
    reports its handle.  Endpoints without an account get a NULL handle,
    accounts without edges get degree 0.
    """
    null_handle = F.lit(None).cast("string")
    zero = F.lit(0).cast("bigint")
    parts = (
        edges.select(
            F.col("src").alias("id"),
            F.lit(1).cast("bigint").alias("out"),
            null_handle.alias("handle"),
        )
        .unionByName(
            edges.select(
                F.col("dst").alias("id"), zero.alias("out"), null_handle.alias("handle")
            )
        )
        .unionByName(
            accounts.select(
                F.col("account_id").alias("id"), zero.alias("out"), "handle"
            )
        )
    )
    return parts.groupBy("id").agg(
        F.sum("out").alias("out_degree"),
        F.first("handle", ignorenulls=True).alias("handle"),
    )


def _pair_partitions(spark: SparkSession, n_pairs: int) -> int:
    """Partitions for ``n_pairs`` cached edges: whole waves over the cluster's
    cores, but never more than the session's shuffle partitions."""
    if n_pairs < EDGES_WORTH_SPREADING:
        return 1
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions expose no SparkContext
        cores = most
    waves = -(-n_pairs // (PAIRS_PER_PARTITION * cores))
    return min(most, waves * cores)


def split_keys(edges: DataFrame, key: str, per_part: int = DEFAULT_TARGETS_PER_BUCKET) -> DataFrame:
    """``(key, parts)`` of the endpoints that own many of the edges.

    At most ``MAX_SPLIT_SOURCES`` rows, so the table can be broadcast.
    """
    counts = edges.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    least = max(per_part, -(-edges.count() // MAX_SPLIT_SOURCES))
    return counts.where(F.col("n") > least).select(key, F.ceil(F.col("n") / least).cast("int").alias("parts"))


@dataclass
class SpreadEdges:
    """Edges with a multiplicity, their sources split into salt buckets.

    ``pairs``: ``(src, salt, dst, mult, ...)``, hash-partitioned on ``keys``;
    when persisted, joins on them reuse the layout and never shuffle the edges
    again.
    ``sources``: ``(id, outdeg, n_salt)``, one row per source.
    ``keys``: source and salt, or the source alone if none had to be split.
    Values that an aggregate by vertex gives then need no shuffle either.
    """

    pairs: DataFrame
    sources: DataFrame
    cached: tuple[DataFrame, ...] = ()
    keys: tuple[str, ...] = ("src", "salt")

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        targets_per_bucket: int = DEFAULT_TARGETS_PER_BUCKET,
        num_partitions: int | None = None,
        persist: bool = False,
        carry: tuple[str, ...] = (),
    ) -> "SpreadEdges":
        """Spread ``edges``, keeping the edge columns named in ``carry``.

        Every edge is kept with multiplicity 1, which avoids an aggregation
        over all edges.  ``persist`` keeps the tables for repeated joins in
        iterative jobs.

        A source is split when it has more edges than a threshold of at
        least ``targets_per_bucket`` that also grows with the graph, so that
        at most ``MAX_SPLIT_SOURCES`` sources can exceed it.  That bound lets
        the table of split sources be broadcast to the edges, which are then
        shuffled only once, into their ``(src, salt)`` layout.
        """
        pairs = edges.select("src", "dst", F.lit(1).cast("bigint").alias("mult"), *carry)
        fanout = pairs.groupBy(F.col("src").alias("id")).agg(
            F.sum("mult").alias("outdeg"), F.count(F.lit(1)).alias("fanout")
        )
        if persist:
            fanout = fanout.persist()
        n_pairs = fanout.agg(F.sum("fanout")).first()[0] or 0
        threshold = max(targets_per_bucket, -(-n_pairs // MAX_SPLIT_SOURCES))
        salts = F.when(
            F.col("fanout") > F.lit(threshold),
            F.ceil(F.col("fanout") / F.lit(threshold)).cast("int"),
        ).otherwise(F.lit(1))
        sources = fanout.select("id", "outdeg", salts.alias("n_salt"))
        split = sources.where(F.col("n_salt") > 1).select(
            F.col("id").alias("src"), F.col("n_salt").alias("_n")
        )
        salted = pairs.join(F.broadcast(split), "src", "left").select(
            "src",
            F.pmod(F.xxhash64("dst"), F.coalesce(F.col("_n"), F.lit(1))).cast("int").alias("salt"),
            "dst",
            "mult",
            *carry,
        )
        if num_partitions is None:
            num_partitions = _pair_partitions(edges.sparkSession, n_pairs)
        keys = ("src",) if persist and split.isEmpty() else ("src", "salt")
        salted = salted.repartition(num_partitions, *keys)
        if not persist:
            return cls(pairs=salted, sources=sources)
        salted = salted.persist()
        salted.count()
        return cls(pairs=salted, sources=sources, cached=(salted, fanout), keys=keys)

    def join_sources(self, values: DataFrame, hash_on_values: bool = False) -> DataFrame:
        """Join per-source rows ``(id, n_salt, ...)`` to their out-edge pairs.

        Each source row is copied once per salt bucket, which is the only
        replication and happens only for high-fan-out sources.  Returns the
        pair columns ``(src, salt, dst, mult, ...)`` next to the value columns.
        ``hash_on_values`` suits rounds where every vertex sends; a small
        frontier is better left to adaptive execution, which broadcasts it.
        """
        value_cols = [c for c in values.columns if c not in ("id", "n_salt")]
        salt = [F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt")] if "salt" in self.keys else []
        fanned = values.select(F.col("id").alias("src"), *salt, *value_cols)
        if hash_on_values:
            # every vertex sends: build the hash table on the vertex-sized
            # side, so the cached edges are neither shuffled nor sorted
            fanned = fanned.hint("shuffle_hash")
        return fanned.join(self.pairs, list(self.keys))

    def send(self, values: DataFrame, value_col: str) -> DataFrame:
        """Send each source's ``value_col`` along its edges, times multiplicity.

        Returns ``(dst, msg)`` per distinct edge pair.
        """
        return self.join_sources(
            values.select("id", "n_salt", value_col), hash_on_values=True
        ).select(
            "dst", (F.col(value_col) * F.col("mult")).alias("msg")
        )

    def unpersist(self) -> None:
        for df in self.cached:
            df.unpersist()


def inverse_degree_messages(edges: DataFrame) -> DataFrame:
    """``(id, msg)``: each edge u -> v sends ``1 / outdeg(u)``, summed at v.

    Vertices without an in-edge get no row; the messages sum to the number of
    distinct sources.
    """
    spread = SpreadEdges.build(edges)
    values = spread.sources.select(
        "id", "n_salt", (F.lit(1.0) / F.col("outdeg")).alias("share")
    )
    return (
        spread.send(values, "share")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("msg").alias("msg"))
    )
