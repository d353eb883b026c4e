"""Exact search for the largest inner products through a pivot-distance index.

Vectors become integers, ``floor(scale * x)``, so scores are exact.  One more component
brings every vector to the length of the longest.  The largest inner products then
belong to the nearest vectors, where the triangle inequality holds.  A vector is keyed by its
nearest pivot and its distance to it.  Vectors of one pivot within a range of distances
form an annulus.  A query first searches the annulus in which it lies itself.  What it
finds there rules out every annulus that can't hold anything better, and the others are
searched outwards from the query's own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glasswing.llm.components import written

PIVOTS = 32
RINGS = 64
UNIT_VALUES = 1 << 19
UNIT_QUERIES = 1 << 16
STEP = 512
FOUND = "query long, query_id long, vec_id long, row long, score long"


def matrix(column: pa.Array, width: int, exact: bool) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros; as doubles where these are exact."""
    offsets = column.offsets.to_numpy()
    lengths = np.diff(offsets)
    out = np.zeros((len(column), width), float if exact else np.int64)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], lengths)] = column.flatten().to_numpy()
    return out


def best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, equal ones by id, then by key."""
    order = np.lexsort((keys, ids, -scores, rows))
    sorted_rows = rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(sorted_rows, sorted_rows)
    return order[rank < k]


class Space:
    """Distances between vectors brought to one length, and the cells of the index."""

    def __init__(self, pivots: np.ndarray, longest: int):
        self.longest = float(longest)
        self.slack = 1e-6 * np.sqrt(self.longest)
        self.pivots = pivots.astype(float)
        self.heights = np.sqrt(np.maximum(self.longest - (self.pivots**2).sum(axis=1), 0))

    def to_pivots(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Distance of each vector to each pivot; queries have no additional component."""
        x = x.astype(float)
        squares = (x * x).sum(axis=1)
        inner = x @ self.pivots.T
        if query:
            return np.sqrt(np.maximum((squares + self.longest)[:, None] - 2 * inner, 0))
        heights = np.sqrt(np.maximum(self.longest - squares, 0))
        return np.sqrt(np.maximum(2 * self.longest - 2 * inner - 2 * np.outer(heights, self.heights), 0))

    def radius(self, x: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Vectors that reach a score lie within this distance of the query."""
        x = x.astype(float)
        return np.sqrt(np.maximum((x * x).sum(axis=1) + self.longest - 2 * scores, 0)) + self.slack


def search(space: Space, x: np.ndarray, at: np.ndarray, floor: np.ndarray, own: np.ndarray, unit: dict, k: int) -> tuple:
    """Each query's best ``k`` of one unit of vectors sorted by distance to their pivot.

    ``at`` is the queries' distance to that pivot and ``floor`` a score that others have
    reached already.  Annuli are taken from the nearest outwards until none can hold more.
    """
    starts = np.arange(0, len(unit["dist"]), STEP)
    low, high = unit["dist"][starts], unit["dist"][np.minimum(starts + STEP, len(unit["dist"])) - 1]
    gaps = np.maximum(np.maximum(low - at[:, None], at[:, None] - high), 0)
    order = np.argsort(gaps, axis=1, kind="stable")
    kept = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    floor = floor.copy()
    for turn in range(len(starts)):
        nearest = order[:, turn]
        open_ = gaps[np.arange(len(x)), nearest] <= space.radius(x, floor)
        if not open_.any():
            break
        parts = [kept]
        for annulus in np.unique(nearest[open_]):
            who = np.flatnonzero(open_ & (nearest == annulus))
            part = slice(starts[annulus], starts[annulus] + STEP)
            scores = x[who] @ unit["x"][part].T
            top = scores.shape[1] - min(k + 1, scores.shape[1])
            least = np.maximum(np.partition(scores, top, axis=1)[:, top], floor[who])
            row, col = np.nonzero(scores >= least[:, None])
            fresh = unit["row"][part][col] != own[who[row]]
            row, col = row[fresh], col[fresh]
            parts.append((who[row], scores[row, col].astype(np.int64), unit["vec_id"][part][col], unit["row"][part][col]))
        pool = tuple(map(np.concatenate, zip(*parts)))
        kept = tuple(c[best(*pool, k)] for c in pool)
        count = np.bincount(kept[0], minlength=len(x))
        full = np.flatnonzero(count >= k)
        floor[full] = np.maximum(floor[full], kept[1][np.cumsum(count)[full] - 1])
    return kept


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, unit_values: int = UNIT_VALUES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns serve ``is_query`` only.
    Every row for which that holds is compared with every other row.  Equal scores go to the smaller
    ``vec_id``; a query with fewer than ``k`` other rows gets all of them.  Rows that share a ``vec_id``
    are rows of their own.  Of two vectors of different lengths, the shorter one counts as ending in zeros.
    A row takes no part if its ``vec_id`` or vector is null, if a component is null or not
    finite, or if its integers' squares sum to more than 2^61, beyond which scores leave 64 bits.
    A task holds at most about ``unit_values`` components of the vectors searched.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 2.0**31 / scale * 2))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
        F.when(finite, F.transform(value, lambda v: F.floor(v * scale))).alias("x"),
    ).withColumn("square", F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    rows = written(rows.where((F.col("square") <= 2.0**61) & F.col("vec_id").isNotNull()), "integers")
    size = rows.agg(F.count("*").alias("n"), F.max("square").alias("longest"), F.max(F.size("x")).alias("width")).first()
    width, exact = max(1, size["width"] or 1), (size["longest"] or 0) < 2.0**53
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("x").toArrow().column("x").combine_chunks()
    space = Space(matrix(chosen, width, True) if size["n"] else np.zeros((1, width)), size["longest"] or 0)
    unit_rows = max(64, unit_values // width)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = space.to_pivots(matrix(batch.column("x"), width, exact), query=False)
                near = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])], names=[*batch.schema.names, "pivot", "dist"])

    index = written(rows.select("vec_id", "asks", "row", "x").mapInArrow(keyed, "vec_id long, asks boolean, row long, x array<long>, pivot int, dist double"), "keys")
    # At most PIVOTS x RINGS cells describe the index, whatever its size; large cells are dealt into units.
    quantiles = F.percentile_approx("dist", [i / RINGS for i in range(1, RINGS)])
    cuts: list[list[float]] = [[] for _ in range(PIVOTS)]
    for r in index.groupBy("pivot").agg(F.count("*").alias("n"), quantiles.alias("cuts")).collect():
        every = -(-RINGS * unit_rows // r["n"])
        cuts[r["pivot"]] = sorted(set(r["cuts"][every - 1 :: every]))
    ring = F.size(F.filter(F.get(F.lit(cuts) if any(cuts) else F.array(*[F.array().cast("array<double>")] * PIVOTS), F.col("pivot")), lambda c: c < F.col("dist")))
    celled = index.withColumn("cell", F.col("pivot") * RINGS + ring)
    cells = sorted(celled.groupBy("cell").agg(F.count("*").alias("n"), F.min("dist").alias("low"), F.max("dist").alias("high")).collect())
    number, low, high = (np.array([c[i] for c in cells]) for i in ("cell", "low", "high"))
    units = {c["cell"]: -(-c["n"] // unit_rows) for c in cells}

    def visits(first: bool):
        """Sends queries to the cell they lie in, or to all others that may hold a better vector."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows or not len(number):
                    continue
                x = matrix(batch.column("x"), width, exact)
                away = space.to_pivots(x, query=True)
                at = away[:, number // RINGS]
                gap = np.maximum(np.maximum(low - at, at - high), 0)
                home = (gap + at * 1e-9).argmin(axis=1)
                mine = np.arange(len(number)) == home[:, None]
                if first:
                    go = mine
                else:
                    # A vector of another pivot is no nearer to the query than half the difference of the pivots' distances.
                    gap = np.maximum(gap, (at - away[:, np.unique(number // RINGS)].min(axis=1)[:, None]) / 2)
                    go = ~mine & (gap <= space.radius(x, batch.column("floor").to_numpy().astype(float))[:, None])
                who, where = np.nonzero(go)
                taken = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(number[where].astype(np.int32)), pa.array(at[who, where])], names=[*taken.schema.names, "cell", "dist"])

        return run

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads a unit's vectors, which come first, and answers the queries behind them."""
        unit, parts, at = None, [], None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in ("cell", "unit", "share", "side")])
            edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, stop in zip(edges[:-1], edges[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if at != (at := tuple(key[:3, start])):
                    unit, parts = None, []
                columns = {c: part.column(c).to_numpy() for c in ("vec_id", "row", "dist", "floor")}
                columns["x"] = matrix(part.column("x"), width, exact)
                if key[3, start] == 0:
                    parts.append(columns)
                    continue
                if parts:
                    unit, parts = {c: np.concatenate([p[c] for p in parts]) for c in columns}, []
                for lo in range(0, stop - start, 1024) if unit else ():
                    own = {c: v[lo : lo + 1024] for c, v in columns.items()}
                    who, scores, ids, rows_ = search(space, own["x"], own["dist"], own["floor"].astype(float), own["row"], unit, k)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (own["row"][who], own["vec_id"][who], ids, rows_, scores))], names=["query", "query_id", "vec_id", "row", "score"])

    def answers(queries: DataFrame, first: bool, name: str) -> DataFrame:
        sent = written(queries.mapInArrow(visits(first), "vec_id long, row long, x array<long>, floor long, cell int, dist double"), "visits")
        shares = {r["cell"]: -(-r["n"] // UNIT_QUERIES) for r in sent.groupBy("cell").agg(F.count("*").alias("n")).collect()}
        if not shares:
            return spark.createDataFrame([], FOUND)
        lookup = lambda counts: F.element_at(F.create_map(*(F.lit(v) for pair in sorted(counts.items()) for v in pair)), F.col("cell"))
        every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        deal = lambda n: F.pmod(F.xxhash64("row"), n).cast("int")
        columns = ["cell", "unit", "share", "side", "dist", "row", "vec_id", "floor", "x"]
        held = celled.where(F.col("cell").isin(list(shares))).withColumn("unit", deal(lookup(units))).withColumn("share", every(lookup(shares)))
        asked = sent.withColumn("share", deal(lookup(shares))).withColumn("unit", every(lookup(units)))
        both = held.withColumns({"side": F.lit(0), "floor": F.lit(0).cast("long")}).select(columns).unionByName(asked.withColumn("side", F.lit(1)).select(columns))
        dealt = both.repartition("cell", "unit", "share").sortWithinPartitions(*columns[:6])
        return written(dealt.mapInArrow(scan, FOUND), name)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    none = F.lit(-(2**62)).cast("long")
    queries = index.where("asks").select("vec_id", "row", "x")
    near = answers(queries.withColumn("floor", none), True, "near")
    floors = ranked(near).where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").alias("floor"))
    reached = queries.join(floors, "row", "left").select("vec_id", "row", "x", F.coalesce("floor", none).alias("floor"))
    return ranked(near.unionByName(answers(reached, False, "far"))).select("query_id", "rank", "vec_id", "score")
