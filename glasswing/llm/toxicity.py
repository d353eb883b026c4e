"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over the words that tell the labels apart.
A text's score is the vote of its nearest examples, weighted by cosine.  They are
found exactly: examples lie in blocks, an inverted index keeps each term's largest
weight in each block, and blocks are read in the order of the best cosine that
these allow until no further block can hold a nearer example.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.words import pieces

EXAMPLES = 20_000
TERMS = 2_000
NEIGHBOURS = 15
BLOCK = 64
STEM = 5
WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """How often each word, and each beginning of a longer word, stands in a text."""
    found = Counter(WORD.findall((text or "").lower()))
    for word, n in list(found.items()):
        if len(word) > STEM:
            found[word[:STEM] + "*"] += n
    return found


class Model(NamedTuple):
    """Weights of terms, and the examples with their votes, in blocks."""

    idf: dict[str, tuple[int, float]]
    weights: np.ndarray  # terms x examples
    toxic: np.ndarray  # share of toxic texts among those with this vector
    copies: np.ndarray
    ids: np.ndarray  # one text with this vector, as evidence
    prior: float
    plain: float  # share of toxic texts among examples without any term


def vector(found: Counter, idf: dict[str, tuple[int, float]]) -> dict[int, float]:
    out = {idf[t][0]: (1 + np.log(n)) * idf[t][1] for t, n in found.items() if t in idf}
    length = np.sqrt(sum(w * w for w in out.values()))
    return {k: w / length for k, w in sorted(out.items())}


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = EXAMPLES, max_terms: int = TERMS) -> Model:
    """A model from texts (``doc_id, text``) and their labels (``doc_id, toxic``).

    At most ``max_examples`` labels are used, drawn by a hash, so that the model that
    goes to every task has a bounded size.  Null labels and labels without a text are
    left out; a document labelled twice is toxic if either label says so.
    """
    ids = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids), "doc_id").repartition(64, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, toxic = Counter(), Counter()
        for piece in pieces(batches):
            for text, label in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist()):
                found = terms(text).keys()
                every.update(found)
                if label:
                    toxic.update(found)
        names = list(every)
        columns = [pa.array(names, pa.string()), pa.array([every[t] for t in names], pa.int64()), pa.array([toxic[t] for t in names], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "n", "n_toxic"])

    size = ids.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    total, prior = max(1, size["n"]), size["toxic"] / max(1, size["n"])
    counts = sample.mapInArrow(count, "term string, n long, n_toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    # How far a term's toxic share lies above the common one, in standard errors.
    surprise = (F.col("n_toxic") - F.col("n") * prior) / F.sqrt(F.col("n") * max(prior * (1 - prior), 1e-9))
    chosen = (
        counts.where((F.col("n") >= 3) & (F.col("n_toxic") >= (0.2 + 0.8 * prior) * F.col("n")) & (surprise > 3.5))
        .orderBy(surprise.desc(), "term").limit(max_terms).collect()
    )
    idf = {r["term"]: (i, float(np.log(1 + total / r["n"]))) for i, r in enumerate(chosen)}

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [vector(terms(t), idf) for t in piece.column("text").to_pylist()]
            columns = [piece.column("doc_id"), piece.column("toxic").cast(pa.int32()), pa.array([list(v) for v in found], pa.list_(pa.int32())), pa.array([list(v.values()) for v in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "terms", "weights"])

    rows = (
        sample.mapInArrow(embed, "doc_id long, toxic int, terms array<int>, weights array<double>")
        .groupBy("terms", "weights").agg(F.avg("toxic").alias("toxic"), F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
        .orderBy("terms", "weights").collect()
    )
    plain = next((r["toxic"] for r in rows if not r["terms"]), prior)
    rows = [r for r in rows if r["terms"]]
    weights = np.zeros((len(idf), -(-len(rows) // BLOCK) * BLOCK), np.float32)
    for j, r in enumerate(rows):
        weights[r["terms"], j] = r["weights"]
    column = lambda name, kind: np.array([r[name] for r in rows], kind)
    return Model(idf, weights, column("toxic", float), column("copies", float), column("doc_id", np.int64), prior, plain)


class Index:
    """Exact nearest examples by cosine with block maxima."""

    def __init__(self, model: Model):
        self.model = model
        self.blocks = model.weights.reshape(len(model.idf), model.weights.shape[1] // BLOCK, BLOCK)
        self.best = self.blocks.max(axis=2) if self.blocks.size else np.zeros((len(model.idf), 0), np.float32)
        self.known: dict[tuple, tuple] = {}

    def nearest(self, query: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, nearest first."""
        at, weight = np.fromiter(query, int), np.fromiter(query.values(), float)
        bounds = weight @ self.best[at]
        found, cosines = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1]:
                break
            found = np.concatenate([found, block * BLOCK + np.arange(BLOCK)])
            cosines = np.concatenate([cosines, weight @ self.blocks[at, block]])
            order = np.lexsort((found, -cosines))[:k]
            found, cosines = found[order], cosines[order]
        return found[cosines > 1e-9], cosines[cosines > 1e-9]

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        """Score, and the nearest examples with their cosines as evidence."""
        query = vector(terms(text), self.model.idf)
        if not query:
            return self.model.plain, [], []
        key = tuple(query.items())
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            found, cosines = self.nearest(query)
            votes = cosines**2 * np.minimum(self.model.copies[found], NEIGHBOURS)
            # One vote for the common share keeps scores from few or far examples moderate.
            score = (votes @ self.model.toxic[found] + self.model.prior) / (votes.sum() + 1)
            self.known[key] = float(np.clip(score, 0, 1)), self.model.ids[found[:3]].tolist(), cosines[:3].tolist()
        return self.known[key]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, evidence, cosines`` of every row, from its text alone.

    A null or empty text, and one without any telling word, scores as the examples
    without such words do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(shared.value)
        for piece in pieces(batches):
            columns = list(zip(*map(index.score, piece.column("text").to_pylist())))
            kinds = [pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc_id", "score", "evidence", "cosines"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, evidence array<long>, cosines array<double>")
