"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected to eight dimensions and rounded to the nearest point of
the E8 lattice, the densest packing there is in that many dimensions.  Near vectors
mostly share a lattice cell or lie in neighbouring ones; several random projections
give each pair several chances.  Signs of further projections rule out most pairs that
share a cell by chance, before any vector is fetched; the rest are checked by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.components import components, written
from glasswing.llm.words import GOLDEN, mix

TABLES = 12
PROBES = 4
CELL = 1.1
COSINE = 0.98
# Words of 64 signs in a vector's signature.
SIGNS = 2


def e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row, in half units: whole or half-odd coordinates with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = near.sum(axis=1) % 2 != 0
        gap = y - near
        worst = np.abs(gap).argmax(axis=1)
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(gap[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return (2 * np.where(nearer[:, None], whole, half)).astype(np.int64)


def cells(vectors: np.ndarray, groups: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Keys of shape (vectors, tables, 1 + probes): the own cell first, then neighbouring ones."""
    rng = np.random.default_rng(8)
    out = np.empty((len(vectors), tables, 1 + probes), np.uint64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for table in range(tables):
        x = unit @ rng.standard_normal((vectors.shape[1], 8)) / CELL + rng.random(8)
        own = e8(x)
        # The cells behind the nearest walls: step from the cell's centre through the point and past it.
        away = x - own / 2
        points = [own]
        order = np.argsort(-np.abs(away), axis=1)
        for probe in range(probes):
            push = away * 1.0
            at = order[:, probe]
            rows = np.arange(len(x))
            push[rows, at] += np.sign(away[rows, at]) * 0.45
            points.append(e8(own / 2 + push * 1.5))
        for p, point in enumerate(points):
            key = groups.astype(np.uint64) * GOLDEN + np.uint64(table + 1)
            for d in range(8):
                key = mix(key * GOLDEN + point[:, d].view(np.uint64))
            out[:, table, p] = key
    return out


def signatures(vectors: np.ndarray, words: int = SIGNS) -> np.ndarray:
    """Signs of random projections, 64 to a word; they differ in proportion to the angle."""
    planes = np.random.default_rng(64).standard_normal((vectors.shape[1], 64 * words))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def most_signs(least: float, words: int = SIGNS) -> int:
    """How many signs may differ: eight standard deviations above the mean at cosine ``least``."""
    n, share = 64 * words, math.acos(max(-1.0, min(1.0, least))) / math.pi
    return math.ceil(n * share + 8 * math.sqrt(n * share * (1 - share)))


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch in parts whose vectors ``x`` have one length."""
    for batch in batches:
        lengths = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            yield batch.filter(pa.array(lengths == length))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled by powers of two so that no square leaves the range of doubles."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def near_duplicates(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null and their cosine, in double
    precision, is at least ``least``.  A vector that is null, empty, zero or holds a null
    or non-finite component links with nothing, and so does one without ``vec_id``.
    ``n_links`` counts the other rows linked directly; rows that share a ``vec_id`` are
    rows of their own, each with its own links.  Vectors of different lengths never
    link.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"), F.col("label").cast("long"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fit = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("x", lambda v: v != 0)
    # Equal vectors are one class with a key of its own: copies never meet as pairs.
    equal = rows.where(fit).groupBy("label", "x").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = written(equal.withColumn("id", F.monotonically_increasing_id()), "vectors")
    signs = [f"s{word}" for word in range(SIGNS)]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_length(batches):
            x = matrix(part.column("x"))
            keys, bits = cells(x, part.column("label").to_numpy() * 4096 + x.shape[1]), signatures(x)
            n, width = len(keys), keys.shape[1] * keys.shape[2]
            home = np.zeros(keys.shape, bool)
            home[:, :, 0] = True
            owner = np.repeat(np.arange(n), width)
            columns = [part.column("id").take(pa.array(owner)), pa.array(keys.reshape(-1).view(np.int64)), pa.array(home.reshape(-1))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(bits[owner, word]) for word in range(SIGNS))], names=["id", "cell", "home", *signs])

    schema = "id long, cell long, home boolean, " + ", ".join(f"{s} long" for s in signs)
    found = written(classes.select("id", "x", "label").mapInArrow(hashed, schema), "cells")
    guests, homes = found.alias("guest"), found.where("home").alias("home")
    differing = sum(F.bit_count(F.col(f"guest.{s}").bitwiseXOR(F.col(f"home.{s}"))) for s in signs)
    a, b = F.col("guest.id"), F.col("home.id")
    # Two vectors at home in one cell meet twice, so the smaller key is taken as the guest.
    meet = (F.col("guest.cell") == F.col("home.cell")) & (a != b) & (~F.col("guest.home") | (a < b)) & (differing <= most_signs(least))
    pairs = guests.join(homes, meet).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_length(batches):
            x, y = matrix(part.column("x")), matrix(part.column("y"))
            cosine = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            yield part.select(["a", "b"]).filter(pa.array(cosine >= least))

    side = lambda name, value: classes.select(F.col("id").alias(name), F.col("x").alias(value))
    links = written(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where(F.size("x") == F.size("y")).select("a", "b", "x", "y").mapInArrow(checked, "a long, b long"), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(classes.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    groups = written(components(links), "groups")
    smallest = groups.join(classes.select("id", "vec_id"), "id").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = classes.join(linked, "id", "left").join(groups.join(smallest, "component"), "id", "left").select(
        "label", "x", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    usable = rows.select("vec_id", F.when(fit, F.col("label")).alias("label"), F.when(fit, F.col("x")).alias("x"))
    out = usable.join(result, ["label", "x"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
