"""Language identification by rank-order profiles.

A language's profile is its most frequent letter n-grams in order of frequency.  A
text gets the language whose profile has the text's own most frequent n-grams at
the most similar ranks: the sum of rank differences is the out-of-place distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.llm.words import pieces, texts

TOP = 300
UNKNOWN = "und"
COUNTED = 400_000


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """(text, gram, count) sorted by text and gram for letter 1- to 3-grams, and the alphabet.

    Runs of other characters act as one word boundary.  A gram is a number in base
    len(alphabet): one digit for each character, digit 0 for a boundary.
    """
    lines = texts(pc.utf8_lower(pc.fill_null(column.cast(pa.string()), "")))
    codes = np.frombuffer(("\n" + "\n".join(lines) + "\n").encode("utf-32-le"), np.uint32)
    present = np.flatnonzero(np.bincount(codes))
    alphabet = ["_", *(c for c in map(chr, present.tolist()) if c.isalpha())]
    digit = np.zeros(int(present[-1]) + 1, np.int64)
    digit[[ord(c) for c in alphabet[1:]]] = np.arange(1, len(alphabet))
    owner = np.repeat(np.arange(len(lines)), [len(t) + 1 for t in lines])
    x, base = digit[codes], len(alphabet)
    one, two, three = x[:-1], x[1:], np.append(x[2:], 0)
    keys = []
    for value, wanted in ((one, one > 0), (base + one * base + two, (one > 0) | (two > 0)), (base + base**2 + (one * base + two) * base + three, two > 0)):
        keys.append((owner * (base + base**2 + base**3) + value)[wanted])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    counts = np.diff(np.append(first, len(keys)))
    return *np.divmod(keys[first], base + base**2 + base**3), counts, alphabet


def spell(gram: int, alphabet: list[str]) -> str:
    base = len(alphabet)
    if gram < base:
        return alphabet[gram]
    if gram < base + base**2:
        return "".join(alphabet[d] for d in divmod(gram - base, base))
    head, last = divmod(gram - base - base**2, base)
    return "".join(alphabet[d] for d in (*divmod(head, base), last))


def number(gram: str, digits: dict[str, int]) -> int:
    """The inverse of ``spell``; -1 when the alphabet lacks a character."""
    base, value = len(digits), 0
    for c in gram:
        if c not in digits:
            return -1
        value = value * base + digits[c]
    return value + (0, 0, base, base + base**2)[len(gram)]


def learn(examples: DataFrame, top: int = TOP) -> dict[str, list[str]]:
    """Profiles of every language in ``examples`` (``text``, ``lang``), from all of its texts.

    What comes back holds ``top`` n-grams for each language, whatever the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            langs, names = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(list(found.values()), pa.int64())], names=["lang", "gram", "n"])

        for piece in pieces(batches):
            owner, gram, counts, alphabet = grams(piece.column("text"))
            langs = piece.column("lang").dictionary_encode()
            of = langs.indices.to_numpy()[owner]
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = of == code
                names, place = np.unique(gram[own], return_inverse=True)
                for name, n in zip(names.tolist(), np.bincount(place, counts[own]).astype(int).tolist()):
                    found[lang, spell(name, alphabet)] += n
            if len(found) > COUNTED:
                yield rows()
                found.clear()
        yield rows()

    counts = examples.where("lang is not null").select("lang", "text").mapInArrow(run, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= top).orderBy("lang", "rank").collect()
    profiles: dict[str, list[str]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict(docs: DataFrame, profiles: dict[str, list[str]], top: int = TOP) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when there are no profiles.  The score says how much nearer the best
    profile is than the next; equal distances go to the language first in order.
    """
    names = sorted(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n = piece.num_rows
            owner, gram, counts, alphabet = grams(piece.column("text"))
            # Most frequent first within each text; equal counts keep the order of the grams.
            order = np.argsort(owner * (1 << 32) - counts, kind="stable")
            owner, gram = owner[order], gram[order]
            starts = np.searchsorted(owner, np.arange(n))
            rank = np.arange(len(owner)) - starts[owner]
            head = rank < top
            owner, gram, rank = owner[head], gram[head], rank[head]
            sizes = np.bincount(owner, minlength=n)
            digits = {c: i for i, c in enumerate(alphabet)}
            distance = np.empty((len(names), n))
            for i, name in enumerate(names):
                keys = np.array([number(g, digits) for g in profiles[name]])
                sort = np.argsort(keys)
                at = np.minimum(np.searchsorted(keys[sort], gram), len(keys) - 1)
                hit = keys[sort][at] == gram
                distance[i] = np.bincount(owner, np.where(hit, np.abs(sort[at] - rank), top), minlength=n)
            lang, score = np.full(n, UNKNOWN, object), np.zeros(n)
            if names:
                ordered = np.sort(distance, axis=0)
                worst = np.maximum(ordered[1] if len(names) > 1 else sizes * top, 1)
                lang = np.where(sizes > 0, np.array(names, object)[distance.argmin(axis=0)], UNKNOWN)
                score = np.where(sizes > 0, np.clip(1 - ordered[0] / worst, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
