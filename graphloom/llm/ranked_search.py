"""Ranked search of all documents for the texts of a query set, over prefix trees.

A document matters to a search only through the query terms it holds.  In order
of frequency, those terms make up a path, and documents with a common beginning
share it.  Every node of the tree knows, over all documents below it, how often
each term occurs at most and how short the texts are at least, which bounds the
score of every one of them.  A search goes down the tree, most promising child
first, and passes over whatever can no longer reach its best results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.llm.arrow_text import list_array, map_texts, record_batch, row_slices
from graphloom.session import cut_lineage

#: Query texts that one pass over the documents serves.
ITEMS_PER_PASS = 500

#: A tree takes documents until they hold this many different query terms in all.
TERMS_PER_TREE = 4_000_000

#: Its nodes hold a bound for every query term, this many in all at most, so many
#: short documents fill a tree too.
BOUNDS_PER_TREE = 24_000_000

#: Documents with a common path that are scored together rather than split further.
LEAF_DOCUMENTS = 64

# ASCII other than letters and digits separates terms; letters become lower case.
_FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def text_terms(text: str) -> list[bytes]:
    """The terms of a text, repeats included, as UTF-8.

    Terms are the longest stretches of ASCII letters and digits and of all
    characters beyond ASCII; only A to Z are changed to lower case.
    """
    return text.encode().translate(_FOLDED).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What an occurrence count is worth in a text of length norm ``m``.

    It grows with ``tf`` and falls with ``m``, so maxima of one and minima of
    the other bound it.
    """
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


@dataclass
class _Node:
    """Documents ``first`` to ``end`` of a tree, which share a path of terms."""

    first: int
    end: int
    number: int
    children: list[_Node] = field(default_factory=list)


class DocumentTree:
    """The tree over the restricted term vectors of some documents.

    ``terms`` holds the documents' terms one document after the other,
    ``counts`` how many each has, ``tf`` their occurrences and ``m`` the
    documents' length norms.  Terms are numbered from the most frequent one on.
    """

    def __init__(self, terms: np.ndarray, tf: np.ndarray, counts: np.ndarray, m: np.ndarray, n_terms: int):
        owner = np.repeat(np.arange(len(counts)), counts)
        entries = np.lexsort((terms, owner))
        terms, tf = terms[entries], tf[entries]
        ends = np.cumsum(counts)
        # Big-endian term numbers compare like the paths, so sorting lays out the tree.
        raw, width = terms.astype(">u4").tobytes(), 4
        paths = [raw[width * (b - n) : width * b] for b, n in zip(ends.tolist(), counts.tolist())]
        self.documents = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
        self.paths = [paths[d] for d in self.documents]

        place = np.empty_like(self.documents)
        place[self.documents] = np.arange(len(place))
        entries = np.lexsort((terms, place[owner]))
        self.terms, tf, self.m = terms[entries], tf[entries], m[self.documents]
        self.ends = np.r_[0, np.cumsum(counts[self.documents])]
        owner = np.repeat(np.arange(len(counts)), counts[self.documents])
        self.impacts = impact(tf, self.m[owner])

        self.nodes: list[_Node] = []
        self.root = self._grown(0, len(paths), 0)
        self.most_tf = np.zeros((len(self.nodes), n_terms), dtype=np.int64)
        self.least_m = np.zeros(len(self.nodes), dtype=np.int64)
        for node in reversed(self.nodes):  # children come after their parent
            if node.children:
                below = [child.number for child in node.children]
                self.most_tf[node.number] = self.most_tf[below].max(axis=0)
                self.least_m[node.number] = self.least_m[below].min()
            else:
                held = slice(self.ends[node.first], self.ends[node.end])
                np.maximum.at(self.most_tf[node.number], self.terms[held], tf[held])
                self.least_m[node.number] = self.m[node.first : node.end].min()

    def _grown(self, first: int, end: int, depth: int) -> _Node:
        """The node of documents ``first`` to ``end``, whose paths agree up to ``depth``.

        Neighbouring branches of few documents share a node.
        """
        root = _Node(first, end, 0)
        self.nodes.append(root)
        unsplit = [(root, depth)]
        while unsplit:
            node, depth = unsplit.pop()
            if node.end - node.first <= LEAF_DOCUMENTS:
                continue
            # Equal first and last paths are equal all through: copies need no splitting by term.
            low, high = self.paths[node.first], self.paths[node.end - 1]
            if low == high:
                cuts = list(range(node.first + LEAF_DOCUMENTS, node.end, LEAF_DOCUMENTS))
            else:
                while low[4 * depth : 4 * depth + 4] == high[4 * depth : 4 * depth + 4]:
                    depth += 1
                step = [self.paths[d][4 * depth : 4 * depth + 4] for d in range(node.first, node.end)]
                branches = [node.first + i for i in range(1, len(step)) if step[i] != step[i - 1]]
                cuts, start = [], node.first
                for cut, following in zip(branches, [*branches[1:], node.end]):
                    if following - start > LEAF_DOCUMENTS:
                        cuts.append(cut)
                        start = cut
            for a, b in zip([node.first, *cuts], [*cuts, node.end]):
                child = _Node(a, b, len(self.nodes))
                self.nodes.append(child)
                node.children.append(child)
                unsplit.append((child, depth))
        return root

    def search(self, terms: np.ndarray, weights: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents that score highest for weighted terms, and their scores.

        Equal scores go to the document that comes first in ``order``.
        Documents that hold none of the terms are left out.
        """
        bounds = impact(self.most_tf[:, terms], self.least_m[:, None]) @ weights
        weight_of = np.zeros(self.most_tf.shape[1], dtype=np.int64)
        weight_of[terms] = weights
        best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if bounds[node.number] < least:
                continue
            if node.children:
                waiting += sorted(node.children, key=lambda child: bounds[child.number])
                continue
            a, b = self.ends[node.first], self.ends[node.end]
            sums = np.r_[0, np.cumsum(weight_of[self.terms[a:b]] * self.impacts[a:b])]
            ends = self.ends[node.first : node.end + 1] - a
            found = sums[ends[1:]] - sums[ends[:-1]]
            good = np.flatnonzero(found >= least)
            best = np.r_[best, self.documents[node.first + good]]
            scores = np.r_[scores, found[good]]
            top = np.lexsort((order[best], -scores))[:k]
            best, scores = best[top], scores[top]
            if len(best) == k:
                least = max(1, int(scores[-1]))
        return best, scores


def restricted_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_terms, terms, tf)``: each document's occurrences of known terms.

    ``n_terms`` counts all its terms, the unknown ones and repeats included.
    """

    def start():
        def compute(texts: list[str]) -> list:
            sizes, held = [], []
            for text in texts:
                terms = text_terms(text)
                sizes.append(len(terms))
                held.append(Counter(filter(None.__ne__, map(vocabulary.get, terms))))
            counts = [len(h) for h in held]
            total = sum(counts)
            numbers = np.fromiter((t for h in held for t in h), dtype=np.int32, count=total)
            tf = np.fromiter((c for h in held for c in h.values()), dtype=np.int32, count=total)
            return [sizes, list_array(numbers, counts), list_array(tf, counts)]

        return compute

    return map_texts(docs, id_col, text_col, "n_terms long, terms array<int>, tf array<int>", start)


def _best_of_trees(vectors: DataFrame, items: list, frequency: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents per item of every tree: ``(item, doc_id, score)``.

    ``items`` lists the terms of each item and ``frequency`` in how many
    documents each term occurs.
    """
    by_frequency = np.argsort(-frequency, kind="stable")
    rank = np.empty_like(by_frequency)
    rank[by_frequency] = np.arange(len(rank))
    weight = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * frequency + 1))).astype(np.int64)
    searches = [(rank[terms], weight[terms]) for terms in items]
    schema = StructType([*StructType.fromDDL("item int"), vectors.schema["doc_id"], *StructType.fromDDL("score long")])

    def answers(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table.column("doc_id").combine_chunks() if table.num_rows else None
        lists = table.column("terms").combine_chunks()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = table.column("n_terms").to_numpy()
        tree = DocumentTree(
            rank[lists.flatten().to_numpy()],
            table.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64),
            counts,
            50 + (50 * sizes * n_docs) // n_terms,
            len(rank),
        )
        order = np.empty(len(counts), dtype=np.int64)
        order[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(order))
        for item, (terms, weights) in enumerate(searches):
            found, scores = tree.search(terms, weights, order, k)
            if len(found):
                yield record_batch([pa.array(np.full(len(found), item)), ids.take(pa.array(found)), pa.array(scores)], schema)

    # Two neighbouring leaves hold more than LEAF_DOCUMENTS, and there are fewer inner nodes than leaves.
    most_documents = BOUNDS_PER_TREE * LEAF_DOCUMENTS // (4 * max(1, len(rank)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n_held = [], 0, 0
        for batch in batches:
            for part in row_slices(batch, pc.list_value_length(batch.column("terms")), TERMS_PER_TREE):
                held.append(part)
                size += len(part.column("terms").flatten())
                n_held += part.num_rows
                if size >= TERMS_PER_TREE or n_held >= most_documents:
                    yield from answers(held)
                    held, size, n_held = [], 0, 0
        if held:
            yield from answers(held)

    return vectors.where(F.size("terms") > 0).mapInArrow(run, schema)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best: ``(item_id, rank, doc_id, score)``.

    A document scores for every term that it shares with the item, more for
    rare terms and for repeated ones, less in long texts; scores are whole
    numbers.  Document frequencies and the mean length are those of all
    documents.  Ranks start at 1; equal scores go to the lower id, a missing
    id last.  Documents without a common term are no result, so an item can
    have fewer than ``k`` rows or none.  NULL texts hold no terms, repeated
    rows are ranked each, and repeated items are answered each.

    The documents are read once per ``ITEMS_PER_PASS`` items.  A pass keeps its
    items' terms, never the documents', on Spark's driver.
    """
    spark = docs.sparkSession
    numbered = items.select(
        F.col(item_id_col).alias("item_id"),
        F.col(item_text_col).cast("string").alias("text"),
    )
    passes = max(1, -(-numbered.count() // ITEMS_PER_PASS))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    answers = [_answered(docs, numbered.where(share == i).collect(), k, id_col, text_col) for i in range(passes)]
    item_type = numbered.schema["item_id"].dataType
    found = None
    for answer, rows in answers:
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], StructType.fromDDL("item int").add("item_id", item_type))
        named = answer.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.union(named)
    return found


def _answered(docs: DataFrame, rows: list, k: int, id_col: str, text_col: str) -> tuple[DataFrame, list]:
    """The ranked documents of one pass, by the position of the item in ``rows``."""
    terms = [sorted(set(text_terms(row.text or ""))) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
    vectors = cut_lineage(restricted_vectors(docs, vocabulary, id_col, text_col), "query-terms")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    items = [np.array([vocabulary[t] for t in held], dtype=np.int64) for held in terms]
    best = _best_of_trees(vectors, items, frequency, n_docs, n_terms, k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), rows
