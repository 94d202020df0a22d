"""Nearest vectors by inner product, with vantage-point trees.

All vectors are put on one sphere, with an additional component that evens out
their lengths.  There, the largest inner product is the smallest distance, and
the triangle inequality holds.  A vantage-point tree splits vectors into those
near to a chosen one and those further away.  A search skips a side that the
triangle inequality rules out; ``reach`` relaxes that rule, from 1 (exact) down
to 0 (one side only), because distances between vectors of many components
differ too little for the strict rule to rule out much.

One tree over a bounded sample deals all vectors out to shards; each shard has a
tree of its own.  A query searches the shard that it lies in and then, with the
distance of its k-th best so far, only those shards that it can reach.  Within a
shard it does the same with the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.samples import hash_sample
from graphloom.session import cut_lineage

#: Share of the k-th best distance within which the other side of a split is searched.
REACH = 0.2

#: Vectors that one shard's tree takes, and queries that search it together.
SHARD_VECTORS = 10_000
SHARD_QUERIES = 5_000

#: Vectors, chosen by hash, that the tree over the shards is made from.
SAMPLE = 10_000

#: Vectors that are compared one by one at the bottom of a tree.
_LEAF = 400

#: Products that are held at once while queries are compared with a leaf.
_PRODUCTS = 4_000_000

#: Rounding errors stay below this share of the values.
_ROUNDING = 1e-10


@dataclass
class VantageTree:
    """A node: the number of a leaf, or a vantage point with its radius and two sides."""

    leaf: int = -1
    point: np.ndarray | None = None
    radius: float = 0.0
    near: VantageTree | None = None
    far: VantageTree | None = None


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(axis=1))


def grow_tree(vectors: np.ndarray, leaf_size: int) -> tuple[VantageTree, list[np.ndarray]]:
    """A tree over the vectors, and the vectors of each leaf by number.

    Half of the vectors lie within the radius of a split.  Vectors that are all
    equally far, such as copies, cannot be split and stay in one leaf.
    """
    root, leaves = VantageTree(), []
    unsplit = [(root, np.arange(len(vectors)))]
    while unsplit:
        node, members = unsplit.pop()
        if len(members) > leaf_size:
            held = vectors[members]
            # A vector far from another one sees a wide spread of distances.
            point = held[_distances(held, held[0]).argmax()]
            away = _distances(held, point)
            radius = np.median(away)
            near = away <= radius if radius < away.max() else away < radius
            if near.any() and not near.all():
                node.point, node.radius = point, float(away[near].max())
                node.near, node.far = VantageTree(), VantageTree()
                unsplit += [(node.near, members[near]), (node.far, members[~near])]
                continue
        node.leaf = len(leaves)
        leaves.append(members)
    return root, leaves


def reachable_leaves(tree: VantageTree, vectors: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that lie within each vector's reach: numbers of vectors and of leaves.

    A reach of 0 gives the one leaf that the vector itself belongs to.
    """
    pairs, waiting = [(np.empty(0, np.int64), np.empty(0, np.int64))], [(tree, np.arange(len(vectors)))]
    while waiting:
        node, at = waiting.pop()
        if not len(at):
            continue
        if node.point is None:
            pairs.append((at, np.full(len(at), node.leaf)))
            continue
        beyond = _distances(vectors[at], node.point) - node.radius
        waiting.append((node.near, at[beyond <= reach[at]]))
        waiting.append((node.far, at[(beyond > 0) | (-beyond < reach[at])]))
    who, leaves = map(np.concatenate, zip(*pairs))
    return who, leaves


def on_sphere(vectors: np.ndarray, sphere: float, query: bool) -> np.ndarray:
    """Vectors with one more component, all of length ``sphere``.

    Queries are stretched to that length, which does not change what is
    nearest to them; the others get what they lack as the new component.
    """
    squares = (vectors**2).sum(axis=1)
    if query:
        return np.column_stack([vectors * (sphere / np.sqrt(squares))[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(sphere**2 - squares, 0))])


def sphere_distance(product: np.ndarray, length: np.ndarray, sphere: float) -> np.ndarray:
    """How far from a query of that length the vectors with that inner product lie.

    Infinite for a product of minus infinity, which stands for no vector.
    """
    squares = 2 * sphere * (sphere - product / length)
    return np.sqrt(np.maximum(squares, 0)) + _ROUNDING * sphere


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with that row of ``b``, summed in order.

    Unlike a matrix product it gives equal vectors equal results.
    """
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def _without_needless_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which vectors can be among the ``k`` nearest to anything.

    Of equal vectors those with the smallest ids win, and one of them may be
    the query itself, so no more than ``k + 1`` of them count.
    """
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].ravel()))
    same = np.r_[False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)]
    at = np.arange(len(order))
    return order[at - np.maximum.accumulate(np.where(same, 0, at)) <= k]


class ShardSearch:
    """The vectors of one shard, their tree, and the best ``k`` per query so far."""

    def __init__(self, shard: pd.DataFrame, queries: pd.DataFrame, k: int, sphere: float):
        ids, vectors = shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_numpy()).astype(np.float64)
        counting = _without_needless_copies(ids, vectors, k)
        self.ids, self.vectors = ids[counting], vectors[counting]
        self.tree, self.leaves = grow_tree(on_sphere(self.vectors, sphere, query=False), _LEAF)
        self.query_ids = queries["query_id"].to_numpy()
        self.queries = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        self.lifted = on_sphere(self.queries, sphere, query=True)
        self.lengths = np.sqrt((self.queries**2).sum(axis=1))
        self.k, self.sphere = k, sphere
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)

    def run(self, known_reach: np.ndarray, reach: float) -> None:
        """Search each query's own leaf, then all within its reach.

        The reach is known from another shard, or follows from the own leaf.
        """
        who, own = reachable_leaves(self.tree, self.lifted, np.zeros(len(self.lifted)))
        own = own[np.argsort(who)]
        self._compare(np.arange(len(own)), own)
        found = reach * sphere_distance(self.scores[:, -1], self.lengths, self.sphere)
        who, leaves = reachable_leaves(self.tree, self.lifted, np.minimum(known_reach, found))
        other = leaves != own[who]
        self._compare(who[other], leaves[other])

    def _compare(self, who: np.ndarray, leaves: np.ndarray) -> None:
        """Compare queries with all vectors of the leaf beside them."""
        order = np.argsort(leaves, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            if len(at):
                members = self.leaves[leaves[at[0]]]
                step = max(1, _PRODUCTS // len(members))
                for i in range(0, len(at), step):
                    self._take_better(who[at[i : i + step]], members)

    def _take_better(self, at: np.ndarray, members: np.ndarray) -> None:
        rough = self.queries[at] @ self.vectors[members].T
        rough[self.query_ids[at][:, None] == self.ids[members]] = -np.inf
        least = self.scores[at, -1]
        if len(members) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        slack = _ROUNDING * self.lengths[at] * self.sphere
        who, what = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        exact = inner_products(self.queries[at[who]], self.vectors[members[what]])
        # Old results and new ones together; places not filled yet lose to all.
        who = np.r_[np.repeat(np.arange(len(at)), self.k), who]
        what = np.r_[self.found[at].ravel(), members[what]]
        scores = np.r_[self.scores[at].ravel(), exact]
        order = np.lexsort((self.ids[what], -scores, who))
        best = order[np.searchsorted(who[order], np.arange(len(at)))[:, None] + np.arange(self.k)]
        self.scores[at], self.found[at] = scores[best], what[best]

    def results(self) -> pd.DataFrame:
        who, slot = np.nonzero(self.found >= 0)
        ids, scores = self.ids[self.found[who, slot]], self.scores[who, slot]
        return pd.DataFrame({"query_id": self.query_ids[who], "vec_id": ids, "score": scores})


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` without vectors that have no direction.

    NULL, empty and zero vectors and those with a NULL or non-finite component
    are left out, as are rows without id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def _dealt_to_shards(rows: DataFrame, tree: VantageTree, sphere: float, query: bool) -> DataFrame:
    """Each row with the number of its own ``shard``, or of all others within its ``reach``."""
    elsewhere = "reach" in rows.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = on_sphere(np.stack(batch["vector"].to_numpy()).astype(np.float64), sphere, query)
                who, own = reachable_leaves(tree, vectors, np.zeros(len(vectors)))
                shards = own
                if elsewhere:
                    own = own[np.argsort(who)]
                    who, shards = reachable_leaves(tree, vectors, batch["reach"].to_numpy())
                    other = shards != own[who]
                    who, shards = who[other], shards[other]
                yield batch.iloc[who].assign(shard=shards)

    return rows.mapInPandas(run, rows.withColumn("shard", F.lit(0)).schema)


def _searched(queries: DataFrame, placed: DataFrame, k: int, sphere: float, reach: float) -> DataFrame:
    """The ``k`` nearest vectors in each query's shard: ``(query_id, vec_id, score)``.

    A shard's vectors are cut into parts and its queries into blocks, and each
    part meets each block in a task of its own, so one task's rows are bounded.
    """
    parts = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("parts"))
    blocks = queries.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_QUERIES).cast("int").alias("blocks"))
    # One row a shard, and there are no more shards than sampled vectors.
    grid = F.broadcast(parts.join(blocks, "shard"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    some = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    asking = queries.join(grid, "shard").withColumn("part", every("parts")).withColumn("block", some("query_id", "blocks"))
    asked = placed.join(grid, "shard").withColumn("part", some("vec_id", "parts")).withColumn("block", every("blocks"))
    cell = ["shard", "part", "block"]

    def search(some_queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if some_queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = ShardSearch(shard, some_queries, k, sphere)
        found.run(some_queries["known"].to_numpy(), reach)
        return found.results()

    asking = asking.select(*cell, "query_id", "vector", (F.col("reach") if "reach" in queries.columns else F.lit(float("inf"))).alias("known"))
    asked = asked.select(*cell, "vec_id", "vector")
    return asking.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score double")


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 20,
    reach: float = REACH,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product: ``(query_id, rank, vec_id, score)``.

    Queries are the rows for which ``is_query`` holds; each is compared with
    all rows but those of its own id.  Ranks start at 1, equal scores go to the
    smaller id.  A query has fewer results only if there are fewer vectors.
    Rows left out by :func:`usable_vectors` neither search nor are found.  Ids
    are unique, and all vectors have the same number of components.

    A larger ``reach`` finds more of the true neighbours and takes longer; 1
    finds all.
    """
    spark = rows.sparkSession
    vectors = cut_lineage(usable_vectors(rows, id_col, vector_col), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    n, sphere = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    chosen = vectors.join(F.broadcast(hash_sample(vectors, "vec_id", SAMPLE)), "vec_id").orderBy("vec_id")
    sample = np.stack(chosen.toPandas()["vector"].to_numpy()).astype(np.float64)
    tree, _ = grow_tree(on_sphere(sample, sphere, query=False), max(5, len(sample) * SHARD_VECTORS // n))

    placed = cut_lineage(_dealt_to_shards(vectors, tree, sphere, query=False), "vectors-in-shards")
    queries = usable_vectors(rows.where(is_query), id_col, vector_col).withColumnRenamed("vec_id", "query_id")
    at_home = cut_lineage(
        _searched(_dealt_to_shards(queries, tree, sphere, query=True), placed, k, sphere, reach), "nearest-at-home"
    )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    kth = ranked(at_home).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    squares = F.greatest(2 * sphere * (sphere - F.col("kth") / length), F.lit(0.0))
    within = reach * (F.sqrt(squares) + _ROUNDING * sphere)
    reaching = queries.join(kth, "query_id", "left").select(
        "query_id", "vector", F.coalesce(within, F.lit(float("inf"))).alias("reach")
    )
    elsewhere = _searched(_dealt_to_shards(reaching, tree, sphere, query=True), placed, k, sphere, reach)
    return ranked(at_home.union(elsewhere)).select("query_id", "rank", "vec_id", "score")
