"""Packing documents into fixed-length training sequences.

A document longer than a window fills whole windows first; what is left is a
remnant shorter than a window.  Remnants are sorted into length classes, and
shallow combinations of classes that fill a window are enumerated.  Non-negative
least squares finds how often to repeat each combination so that together they
use up the histogram of remnants; the counts are rounded down, and the few
remnants left over are packed greedily.  Only the histogram of classes reaches
the driver; the plan it returns is as small, whatever the number of documents.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glasswing.llm.words import IdTable, pieces, split, texts
from glasswing.session import scratch_path

WINDOW = 2048
STEP = 16
DEPTH = 3
END_ID = 1


# The tokenizer's own cut of normalised text, for words of Latin letters; any other word goes to it whole.
PARTS = regex.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
OTHER = regex.compile(r"[^\x21-\x84\x86-\x9f\xa1-\u012f\u0131-\u024f]|<\|")
WORD_END = "</w>"


class Encoder:
    """Encodes texts as a tokenizer does that drops white space and marks word ends.

    No token reaches from one white-space-separated word into the next, nor from
    one part of a word into another, so each distinct part is encoded once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        names = {i: name for name, i in self.tokenizer.get_vocab().items()}
        self.ends = np.array([names.get(i, "").endswith(WORD_END) for i in range(max(names) + 1)])
        self.words, self.parts = IdTable(self.find_words), IdTable(self.find_parts)

    def whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int64), np.fromiter(map(len, found), np.int64, len(found))

    def find_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new parts, encoded many to a text; a part ends at each token with the end mark."""
        ids, _ = self.whole([" ".join(parts[i : i + 100]) for i in range(0, len(parts), 100)])
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def find_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, from the ids of their parts."""
        other = np.array([OTHER.search(w) is not None for w in words])
        parts = PARTS.findall(" ".join("" if o else w for o, w in zip(other.tolist(), words)).lower())
        table = pa.array(parts, pa.string()).dictionary_encode()
        codes, names = table.indices.to_numpy(), texts(table.dictionary)
        gaps = codes == (names.index(" ") if " " in names else -1)
        bounds = np.flatnonzero(np.concatenate([[True], gaps, [True]])) - np.arange(len(words) + 1)
        names = ["" if name == " " else name for name in names]
        ids, bounds = self.parts.join(codes[~gaps], bounds, names)
        lengths = np.diff(bounds)
        if other.any():
            more, sizes = self.whole([w for o, w in zip(other.tolist(), words) if o])
            ids = np.insert(ids, np.repeat(bounds[:-1][other], sizes), more)
            lengths[other] = sizes
        return ids, lengths

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin and end."""
        codes, bounds, words = split(column)
        return self.words.join(codes, bounds, texts(words))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """Kept by a Python worker from one task to the next."""
    return Encoder(tokenizer)


def cut(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``window`` ids: ``doc_id, start, length, ids_crc32, doc_tokens``.

    Every text's ids are followed by ``end_id``; a null text has that id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.uint32)
        for piece in pieces(batches):
            ids, bounds = encoder(tokenizer).encode(piece.column("text"))
            rows = []
            for doc, a, b in zip(piece.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], end).astype("<u4")
                for start in range(0, len(own), window):
                    part = own[start : start + window]
                    rows.append((doc, start, len(part), zlib.crc32(part.tobytes()), len(own)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = np.linalg.norm(a, axis=0)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x) / scale
        gain[active] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if trial[active].min() > 0:
                x = trial
                break
            falling = active & (trial <= 0)
            step = float(np.min(x[falling] / np.maximum(x[falling] - trial[falling], 1e-300)))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
    return x


def combinations(classes: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """Up to ``depth`` classes (class k takes k steps) that fill a window of ``classes`` steps."""
    out = []
    for n in range(1, depth + 1):
        for head in itertools.combinations_with_replacement(range(1, classes + 1), n - 1):
            last = classes - sum(head)
            if last >= (head[-1] if head else 1):
                out.append((*head, last))
    return out


def plan(histogram: dict[int, int], classes: int, depth: int = DEPTH) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (classes in one sequence, how many such sequences); uses the histogram up exactly."""
    left = np.zeros(classes + 1, np.int64)
    for k, n in histogram.items():
        left[k] = n
    used = [c for c in combinations(classes, depth) if all(left[k] for k in c)]
    out = []
    if used:
        a = np.zeros((classes + 1, len(used)))
        for j, c in enumerate(used):
            for k in c:
                a[k, j] += 1
        times = nonnegative_least_squares(a, left.astype(float))
        for j in np.argsort(-times):
            # Rounding and the fit's error must not use more remnants than there are.
            n = min([int(times[j] + 1e-6), *(int(left[k] // used[j].count(k)) for k in set(used[j]))])
            if n > 0:
                out.append((used[j], n))
                for k in used[j]:
                    left[k] -= n
    # The rest, largest first: repeat the fullest sequence that the remaining classes allow.
    while left.any():
        free, chosen, have = classes, [], left.copy()
        for k in range(classes, 0, -1):
            n = min(int(have[k]), free // k)
            chosen += [k] * n
            free -= n * k
        n = min(int(left[k] // chosen.count(k)) for k in set(chosen))
        out.append((tuple(chosen), n))
        for k in chosen:
            left[k] -= n
    return out


def slots(sequences: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where remnants go: (class, first rank, last rank, first sequence, remnants a sequence, first slot)."""
    used, sequence, out = {}, 0, []
    for classes, n in sequences:
        slot = 0
        for k in sorted(set(classes)):
            many = classes.count(k)
            first = used.get(k, 0)
            used[k] = first + n * many
            out.append((k, first, used[k] - 1, sequence, many, slot))
            slot += many
        sequence += n
    return out


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, step: int = STEP, depth: int = DEPTH) -> DataFrame:
    """Every piece with its place: the columns of ``cut`` and ``sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each token
    lies in one piece.  Rows with a null or repeated ``doc_id`` are packed like any
    other.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    classes = window // step
    path = scratch_path(spark, "packing")
    cut(docs, tokenizer_path, window).write.parquet(path)
    found = spark.read.parquet(path)
    whole = F.col("length") == window
    # Ranks within a class without one task for a class: count by chunk, add up the chunks, rank inside them.
    chunks = found.withColumn("class", F.when(whole, 0).otherwise(F.ceil(F.col("length") / step)).cast("int")).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(max(1, found.count() // 50_000)))
    )
    counts = chunks.groupBy("class", "chunk").count()
    before = counts.select("class", "chunk", (F.sum("count").over(Window.partitionBy("class").orderBy("chunk")) - F.col("count")).alias("before"))
    histogram = {r[0]: r[1] for r in counts.groupBy("class").agg(F.sum("count")).collect()}
    n_whole = histogram.pop(0, 0)
    places = slots(plan(histogram, classes, depth)) or [(-1, 0, 0, 0, 1, 0)]
    inside = Window.partitionBy("class", "chunk").orderBy("doc_id", "start", "ids_crc32")
    ranked = chunks.withColumn("rank", F.row_number().over(inside) - 1).join(before, ["class", "chunk"]).withColumn("rank", F.col("rank") + F.col("before"))
    # At most a row for each class and combination: a bound that does not depend on the documents.
    table = spark.createDataFrame(places, "class int, first long, last long, sequence long, many long, slot long")
    placed = ranked.where("class > 0").join(
        F.broadcast(table.withColumnRenamed("class", "k")), (F.col("class") == F.col("k")) & F.col("rank").between(F.col("first"), F.col("last"))
    )
    at = F.col("rank") - F.col("first")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    remnants = placed.select(
        *columns, (F.lit(n_whole) + F.col("sequence") + F.floor(at / F.col("many"))).alias("sequence_id"), (F.col("slot") + at % F.col("many")).alias("slot")
    )
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    remnants = remnants.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    return ranked.where("class = 0").select(*columns, F.col("rank").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).unionByName(remnants)
