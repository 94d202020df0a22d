"""Communities: groups of vertices with more links inside than chance would give them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from graphloom.operators.graph_parts import in_parts, packed, packed_rising, unpacked, unpacked_rising
from graphloom.session import cut_lineage, cut_lineage_counting, discard

#: Modularity that three rounds of moves, or a whole pass of them, must add to go on.
LEAST_GAIN = 0.002

#: Rounds of moves in one pass; what they leave undone, the next pass does.
ROUNDS = 9

#: The members that a community has in one part of the graph, as places among
#: the vertices of that part, and the sum of their degrees.
_STATE = "part int, community long, degree long, members array<int>"

#: What ``other`` tells ``part``: communities, their total degrees, and which of them each vertex is in.
_NEWS = "part int, other int, communities binary, totals binary, places binary"


def communities(edges: DataFrame) -> DataFrame:
    """``(id, community_id, community_size)`` for both ends of all edges ``(src, dst)``.

    ``community_id`` is the smallest vertex of the community.  Direction,
    repeats and self-loops do not matter; a vertex without neighbours is a
    community of its own.

    The split seeks a high modularity: the share of links inside communities,
    less the share expected if the same vertices were linked at random.  Single
    vertices move to the neighbouring community that gains most by them.  Then
    each community becomes one vertex of a smaller weighted graph, in which
    whole communities move in the same way, as long as it pays.  As that
    leaves some vertices on the wrong side, single vertices move once more, and
    so on.  In each round only about half of the vertices may move:
    otherwise neighbours would keep changing places.

    The links are moved only to lay them out.  A round moves the communities of
    the vertices, packed, to the parts of the graph where they have neighbours.
    """
    # A self-loop has no weight, but keeps a vertex without neighbours in the graph.
    links = edges.select("src", "dst", (F.col("src") != F.col("dst")).cast("long").alias("weight"))
    parts = in_parts(links, edges.count())
    try:
        members = cut_lineage(_named(parts, _best_split(parts)), "community-members")
    finally:
        parts.unpersist()
    sizes = members.groupBy("community").agg(F.min("id").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return members.join(cut_lineage(sizes, "community-sizes"), "community").select("id", "community_id", "community_size")


def _best_split(parts: DataFrame) -> DataFrame:
    """The community of every vertex, as ``_STATE``."""
    alone = _each_alone(parts)
    weight = alone.agg(F.sum("degree")).first()[0]
    if not weight:
        return alone
    best, score = _moved(parts, alone, weight)
    while True:
        merged = _merged(parts, best, weight)
        refined, reached = _moved(parts, merged, weight)
        if reached <= score:
            discard(refined)
            return best
        discard(best)
        gained, best, score = reached - score, refined, reached
        if gained < LEAST_GAIN:
            return best


def _each_alone(parts: DataFrame) -> DataFrame:
    own = parts.where("part = other").select("part", "ids", "degrees")
    return cut_lineage(own.mapInArrow(_singles, _STATE), "community-moves")


def _moved(parts: DataFrame, state: DataFrame, weight: int) -> tuple[DataFrame, float]:
    """Move vertices between communities; also the modularity reached.  Uses up ``state``."""
    scores = []
    while True:
        following, score = _one_round(parts, state, weight, len(scores))
        scores.append(score)
        if len(scores) > ROUNDS or (len(scores) > 3 and score - scores[-4] < LEAST_GAIN):
            discard(following)
            return state, score
        discard(state)
        state = following


def _one_round(parts: DataFrame, state: DataFrame, weight: int, round_no: int) -> tuple[DataFrame, float]:
    """The state after one round of moves, and the modularity before it."""
    links = parts.select("part", "other", "own", "theirs", "weight", "ids")
    chosen = links.groupBy("part").cogroup(_news(parts, state).groupBy("part")).applyInArrow(_choices(weight, round_no), f"{_STATE}, surplus double")
    seen = Observation()
    written = cut_lineage(chosen.observe(seen, F.sum("surplus").alias("surplus")).drop("surplus"), "community-moves")
    return written, seen.get["surplus"] / weight


def _news(parts: DataFrame, state: DataFrame) -> DataFrame:
    """What the parts tell each other about the communities of their vertices."""
    totals = state.select("part", "community", "members", F.sum("degree").over(Window.partitionBy("community")).alias("total"))
    return parts.select("part", "other", "told").groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(_told, _NEWS)


def _merged(parts: DataFrame, state: DataFrame, weight: int) -> DataFrame:
    """The state after whole communities have moved, level by level."""
    level, moved, members, score = parts, state, state, None
    while True:
        links = level.select("part", "other", "own", "theirs", "weight").groupBy("part")
        between = links.cogroup(_news(level, moved).groupBy("part")).applyInArrow(_between, "src long, dst long, weight long")
        between, n = cut_lineage_counting(between.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), F.lit(True), "community-links")
        if level is not parts:
            level.unpersist()
            discard(moved)
        level = in_parts(between, n)
        moved, reached = _moved(level, _each_alone(level), weight)
        discard(between)
        onward = _named(level, moved).select(F.col("id").alias("community"), F.col("community").alias("onward"))
        following = members.join(onward, "community").select("part", F.col("onward").alias("community"), "degree", "members")
        previous, members = members, cut_lineage(following, "community-moves")
        if previous is not state:
            discard(previous)
        if score is not None and reached - score < LEAST_GAIN:
            level.unpersist()
            discard(moved)
            return members
        score = reached


def _named(parts: DataFrame, state: DataFrame) -> DataFrame:
    """``(id, community)`` of every vertex."""
    ids = parts.where("part = other").select("part", "ids")
    return ids.groupBy("part").cogroup(state.select("part", "community", "members").groupBy("part")).applyInArrow(_with_ids, "id long, community long")


def _singles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, ids, degrees in zip(*(column.to_pylist() for column in batch.columns)):
            ids = unpacked_rising(ids)
            yield from _state_rows(part, ids, unpacked(degrees)).to_batches()


def _state_rows(part: int, community: np.ndarray, degree: np.ndarray) -> pa.Table:
    """One row per community, given those of all vertices of a part in order."""
    order = np.argsort(community, kind="stable").astype(np.int32)
    starts = np.flatnonzero(np.diff(community[order], prepend=community[order[:1]] - 1))
    members = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(order))
    columns = [np.full(len(starts), part, np.int32), community[order[starts]], np.add.reduceat(degree[order], starts)]
    return pa.table([*map(pa.array, columns), members], ["part", "community", "degree", "members"])


def _by_vertex(state: pa.Table) -> np.ndarray:
    """The row of the state in which each vertex of the part stands."""
    members = state["members"].combine_chunks()
    rows = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
    found = np.empty(len(rows), np.int64)
    found[members.flatten().to_numpy()] = rows
    return found


def _with_ids(parts: pa.Table, state: pa.Table) -> pa.Table:
    return pa.table({"id": unpacked_rising(parts["ids"][0].as_py()), "community": state["community"].to_numpy()[_by_vertex(state)]})


def _told(key: tuple, parts: pa.Table, state: pa.Table) -> pa.Table:
    communities, first, rows = np.unique(state["community"].to_numpy(), return_index=True, return_inverse=True)
    totals, current = state["total"].to_numpy()[first], rows[_by_vertex(state)]
    news = []
    for told in parts["told"].to_pylist():
        places = current[unpacked_rising(told)]
        used = np.zeros(len(communities), bool)
        used[places] = True
        news.append((packed_rising(communities[used]), packed(totals[used]), packed((np.cumsum(used) - 1)[places])))
    columns = [pa.array(column, pa.binary()) for column in zip(*news)]
    return pa.table([parts["other"], pa.array([key[0].as_py()] * len(news), pa.int32()), *columns], ["part", "other", "communities", "totals", "places"])


class _Ties(NamedTuple):
    """To which communities the vertices of a part have links, and of what weight."""

    communities: np.ndarray
    totals: np.ndarray
    #: Each vertex's own community; like ``community``, a place in ``communities``.
    current: np.ndarray
    #: Weight of the links within each vertex, which may stand for a community.
    within: np.ndarray
    #: One entry per vertex and community, in that order; its own is always there.
    vertex: np.ndarray
    community: np.ndarray
    weight: np.ndarray


def _ties(part: int, links: pa.Table, news: pa.Table) -> _Ties:
    named = [unpacked_rising(x) for x in news["communities"].to_pylist()]
    communities, first, codes = np.unique(np.concatenate(named), return_index=True, return_inverse=True)
    totals = np.concatenate([unpacked(x) for x in news["totals"].to_pylist()])[first]
    codes = np.split(codes, np.cumsum([len(x) for x in named])[:-1])
    heard = {other: code[unpacked(places)] for other, code, places in zip(news["other"].to_pylist(), codes, news["places"].to_pylist())}
    current = heard[part]
    every = np.arange(len(current))
    keys, weights = [every * len(communities) + current], [np.zeros(len(current), np.int64)]
    for other, own, theirs, weight in zip(*(links[c].to_pylist() for c in ("other", "own", "theirs", "weight"))):
        own, theirs, weight = unpacked_rising(own), unpacked(theirs), unpacked(weight)
        if other == part:
            loop = own == theirs
            within = np.bincount(own[loop], weight[loop], len(current)).astype(np.int64)
            own, theirs, weight = own[~loop], theirs[~loop], weight[~loop]
        keys.append(own * len(communities) + heard[other][theirs])
        weights.append(weight)
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    vertex, community = np.divmod(keys[starts], len(communities))
    return _Ties(communities, totals, current, within, vertex, community, np.add.reduceat(np.concatenate(weights)[order], starts))


def _drawn(ids: np.ndarray, round_no: int) -> np.ndarray:
    """About half of the vertices, others in each round: those with an even ``xxhash64(id, round_no)``."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(33))) * p2
        x = (x ^ (x >> np.uint64(29))) * p3
        return x ^ (x >> np.uint64(32))

    seed = p5 + np.uint64(42 + 8)
    by_id = mixed(turned(seed ^ (turned(ids.view(np.uint64) * p2, 31) * p1), 27) * p1 + p4)
    by_round = (np.array([round_no], np.uint64) * p1) ^ (by_id + p5 + np.uint64(4))
    return mixed(turned(by_round, 23) * p2 + p3) % np.uint64(2) == 0


def _choices(weight: int, round_no: int):
    """Let vertices move to the community that gains most by them."""

    def run(key: tuple, links: pa.Table, news: pa.Table) -> pa.Table:
        part = key[0].as_py()
        ties = _ties(part, links, news)
        starts = np.flatnonzero(np.diff(ties.vertex, prepend=-1))
        degree = np.add.reduceat(ties.weight, starts) + ties.within
        own = ties.community == ties.current[ties.vertex]
        # What the others in the community add up to, without the vertex itself.
        others = ties.totals[ties.community] - np.where(own, degree[ties.vertex], 0)
        gain = ties.weight - degree[ties.vertex] * (others / weight)
        # Of equal gains the vertex's own community wins, then the last one.
        place = np.arange(len(gain)) + np.where(own, len(gain), 0)
        place[gain < np.maximum.reduceat(gain, starts)[ties.vertex]] = -1
        best = ties.community[np.maximum.reduceat(place, starts) % len(gain)]
        ids = next(ids for ids in links["ids"].to_pylist() if ids is not None)
        may_move = _drawn(unpacked_rising(ids), round_no)
        state = _state_rows(part, ties.communities[np.where(may_move, best, ties.current)], degree)
        surplus = np.zeros(len(state))
        surplus[0] = (ties.weight[own] + ties.within - degree * (ties.totals[ties.current] / weight)).sum()
        return state.append_column("surplus", pa.array(surplus))

    return run


def _between(key: tuple, links: pa.Table, news: pa.Table) -> pa.Table:
    """The links between communities, and within them, as far as a part's vertices have them.

    Both ends see a link.  One between two communities counts at one end, one
    within a community at both, since it adds to the degrees of both.
    """
    ties = _ties(key[0].as_py(), links, news)
    src, dst = np.append(ties.current[ties.vertex], ties.current), np.append(ties.community, ties.current)
    keys, weight = src * len(ties.communities) + dst, np.append(ties.weight, ties.within)
    keys, weight = keys[src <= dst], weight[src <= dst]
    keys, places = np.unique(keys, return_inverse=True)
    src, dst = np.divmod(keys, len(ties.communities))
    weight = np.bincount(places, weight).astype(np.int64)
    return pa.table({"src": ties.communities[src], "dst": ties.communities[dst], "weight": weight})
