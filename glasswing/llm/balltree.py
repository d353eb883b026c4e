"""Exact ranked search for texts with ball trees over sparse term vectors.

A document's score for an item is an inner product of integers: the item's term weights
times the document's term frequencies, damped by its length.  Each task sorts its
documents into trees.  A node knows the centre of its documents and the radius around it
that holds them all, which bounds the score of everything below it.  An item's search opens
the most promising node first and ends when no node can reach the items found so far.
Bounds are rounded up, and only whole integers decide in the leaves, so results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.llm.components import written
from glasswing.llm.words import pieces, utf8

BEST = 10
TREE = 4096
LEAF = 64
BLOCK_TERMS = 200_000
NO_ID = np.iinfo(np.int64).max
# Digits, letters and everything beyond ASCII make terms; only A-Z change their case.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> Counter:
    """How often each term stands in a UTF-8 text."""
    return Counter(text.translate(TERMS).split())


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Item(NamedTuple):
    """A query: its terms, their integer weights with repeats, and the same scaled for the bounds."""

    terms: np.ndarray
    weights: np.ndarray
    scaled: np.ndarray
    length: float


class Tree:
    """A ball tree over documents given by the positions, values and number of their terms.

    A term of weight w counts as its value times the root of w, and an item's count of it likewise:
    inner products stay as they are, while common terms of little weight hardly widen the balls.
    """

    def __init__(self, ids: np.ndarray, at: np.ndarray, values: np.ndarray, sizes: np.ndarray, roots: np.ndarray):
        self.width = len(roots)
        self.scaled = values * roots[at]
        self.at, self.values, self.sizes = at, values, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.centres, self.radii, self.children, self.leaves = [], [], {}, {}
        self.ids = ids
        self.build(np.arange(len(ids)))

    def build(self, docs: np.ndarray) -> int:
        node, sizes = len(self.radii), self.sizes[docs]
        entries = ranges(self.starts[docs], sizes)
        at, scaled = self.at[entries], self.scaled[entries]
        starts = np.cumsum(sizes) - sizes
        centre = np.bincount(at, scaled, self.width) / len(docs)
        squares, length = np.add.reduceat(scaled * scaled, starts), centre @ centre
        away = squares + length - 2 * np.add.reduceat(scaled * centre[at], starts)
        self.centres.append(centre)
        # The square of a distance is off by rounding in proportion to the squares that it is made of.
        self.radii.append(math.sqrt(max(0.0, away.max()) + 1e-12 * (squares.max() + length) * len(at)))
        if len(docs) <= LEAF:
            self.leaves[node] = (self.ids[docs], at, self.values[entries], starts)
            return node
        far = int(away.argmax())
        direction = -centre
        own = slice(starts[far], starts[far] + sizes[far])
        direction[at[own]] += scaled[own]
        order = np.argsort(np.add.reduceat(scaled * direction[at], starts), kind="stable")
        half = len(docs) // 2
        self.children[node] = [self.build(docs[order[:half]]), self.build(docs[order[half:]])]
        return node

    def bound(self, node: int, item: Item) -> float:
        """No document below the node scores more."""
        inner = self.centres[node][item.terms] @ item.scaled
        reach = item.length * self.radii[node]
        return inner + reach + 1e-9 * (abs(inner) + reach) + 1

    def search(self, item: Item, found: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The best ``k`` of those found so far and the tree's documents, as (-score, id)."""
        weights = np.zeros(self.width, np.int64)
        weights[item.terms] = item.weights
        turn = count()
        open_ = [(-self.bound(0, item), next(turn), 0)]
        while open_:
            bound, _, node = heapq.heappop(open_)
            if len(found) == k and -bound < -found[-1][0]:
                break
            if node in self.leaves:
                ids, at, values, starts = self.leaves[node]
                scores = np.add.reduceat(weights[at] * values, starts)
                good = np.flatnonzero(scores >= max(1, -found[-1][0] if len(found) == k else 1))
                if len(good):
                    found = heapq.nsmallest(k, found + list(zip((-scores[good]).tolist(), ids[good].tolist())))
            else:
                for child in self.children[node]:
                    heapq.heappush(open_, (-self.bound(child, item), next(turn), child))
        return found


def blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Items with their terms, as many at a time as have ``BLOCK_TERMS`` terms together."""
    ids, found, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        found.append(terms((row["text"] or "").encode()))
        size += len(found[-1])
        if size >= BLOCK_TERMS:
            yield ids, found
            ids, found, size = [], [], 0
    if ids:
        yield ids, found


def ranked(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  A document scores where it shares a term with the item.  Equal scores go to the smaller
    ``doc_id``, null ids last.  Null and empty texts have no terms: such documents are never
    found, and such items find nothing.  Rows that share an id are rows of their own.
    Items are read in blocks of bounded size; every block searches all documents.
    """
    spark, schema = docs.sparkSession, items.select("item_id").schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {schema}, rank int, doc_id long, score long")
    for ids, asked in blocks(items):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
        if vocabulary:
            found = search_block(docs, asked, vocabulary, k)
            names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {schema}")
            results = results.unionByName(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results


def search_block(docs: DataFrame, asked: list[Counter], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    """``item, rank, doc_id, score`` for items given by their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in pieces(batches):
            sizes, at, times = [], [], []
            for text in utf8(piece.column("text")):
                found = terms(text)
                sizes.append(found.total())
                both = found.keys() & known.keys()
                at.append([known[t] for t in both])
                times.append([found[t] for t in both])
            columns = [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(at, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "at", "times"])

    counts = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n long, at array<int>, times array<long>").where("n > 0"), "terms")
    total = counts.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    held = np.zeros(len(vocabulary))
    for row in counts.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        held[row["at"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    roots = np.sqrt(weights)
    items = []
    for found in asked:
        at = np.array([vocabulary[t] for t in found], np.int64)
        times = np.array(list(found.values()), np.int64)
        items.append(Item(at, weights[at] * times, roots[at] * times, float(np.linalg.norm(roots[at] * times))))
    model = docs.sparkSession.sparkContext.broadcast((items, roots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, roots = model.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE):
                part = batch.slice(start, TREE)
                sizes = np.diff(part.column("at").offsets.to_numpy())
                at, times = part.column("at").flatten().to_numpy(), part.column("times").flatten().to_numpy()
                n = np.repeat(part.column("n").to_numpy(), sizes)
                damp = 100 - 75 + 75 * n * total["docs"] // total["terms"]
                tree = Tree(part.column("doc_id").fill_null(NO_ID).to_numpy(), at, 1_000_000_000 * times // (1000 * times + 8 * damp), sizes, roots)
                for i, item in enumerate(items):
                    if len(item.terms):
                        best[i] = tree.search(item, best[i], k)
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, doc in found]
        item, doc, score = (np.array([r[c] for r in rows], np.int64) for c in range(3))
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc, mask=doc == NO_ID), pa.array(score)], names=["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    found = counts.where(F.size("at") > 0).mapInArrow(search, "item int, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
