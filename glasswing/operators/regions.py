"""Nearest neighbours by regions of the corpus, for vectors of few dimensions.

Cuts along single dimensions, learned from a bounded sample, divide the corpus into
regions; every row is then placed and every region gets the exact
bounds of its rows.  A query first meets its own region, which gives a distance within
which its k nearest rows must lie.  Then it visits those other regions whose bounds come
that near, and no others, so the result is exact whatever the cuts are.  Every visit moves the
query's vector, so an exact search takes few wide regions, and a task cuts its region again
into leaves of some hundred rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.session import stored

REGION_ROWS = 4096
MAX_REGIONS = 4096
# An exact search has this many regions, and more only when they would exceed so many rows.
WIDE_REGIONS = 32
WIDE_ROWS = 131_072
LEAF_ROWS = 1024
SAMPLE_PER_REGION = 64
# Distances are screened in chunks of this many pairs.
CHUNK_PAIRS = 250_000


def learn_cuts(sample: np.ndarray, regions: int) -> np.ndarray:
    """Rows ``dimension, value, low child, high child``; a negative child -1 - r is region r."""
    cuts: list[list[float]] = []
    found = 0

    def divide(rows: np.ndarray, wanted: int) -> int:
        nonlocal found
        if wanted > 1 and len(rows) > 1:
            for dim in np.argsort(-rows.std(axis=0), kind="stable"):
                values = np.sort(rows[:, dim])
                value = values[len(values) // 2]
                if value == values[0]:
                    larger = values[values > value]
                    if not len(larger):
                        continue
                    value = larger[0]
                at = len(cuts)
                cuts.append([dim, value, 0, 0])
                low = rows[:, dim] < value
                cuts[at][2] = divide(rows[low], wanted // 2)
                cuts[at][3] = divide(rows[~low], wanted - wanted // 2)
                return at
        found += 1
        return -found

    divide(sample, regions)
    return np.array(cuts, dtype=np.float64).reshape(-1, 4)


def place(cuts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The region of every vector."""
    node = np.zeros(len(vectors), dtype=np.int64) if len(cuts) else np.full(len(vectors), -1)
    while len(open_ := np.nonzero(node >= 0)[0]):
        cut = cuts[node[open_]]
        high = vectors[open_, cut[:, 0].astype(int)] >= cut[:, 1]
        node[open_] = np.where(high, cut[:, 3], cut[:, 2]).astype(np.int64)
    return -1 - node


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column, one per row."""
    if not len(column):
        return np.zeros((0, 1))
    flat = pa.concat_arrays([c.flatten() for c in column.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def length(differences: np.ndarray, p: float) -> np.ndarray:
    """The Minkowski length of the last axis; 2 is Euclidean and 1 is Manhattan."""
    if p == 2:
        return np.sqrt((differences * differences).sum(axis=-1))
    if p == 1:
        return differences.sum(axis=-1)
    return (differences ** p).sum(axis=-1) ** (1.0 / p)


def nearest(q: np.ndarray, qid: np.ndarray, c: np.ndarray, cid: np.ndarray, within: np.ndarray, k: int, p: float,
            exclude_self: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, positions of their k nearest corpus rows not farther than ``within``, and distances."""
    found = []
    step = max(1, CHUNK_PAIRS // max(1, len(c)))
    squares = (c * c).sum(axis=1)
    terms = np.vstack([-2.0 * c.T, squares])
    for s in range(0, len(q), step):
        part, limit = q[s:s + step], within[s:s + step]
        # A cheap screen first; its slack is far above its rounding, and what passes is measured exactly.
        if p == 2:
            own = (part * part).sum(axis=1)
            screen = np.hstack([part, np.ones((len(part), 1))]) @ terms
            slack = 1e-12 * (own + squares.max(initial=0.0))
            most = limit * limit * (1 + 1e-9) - own
        else:
            screen = np.zeros((len(part), len(c)))
            for d in range(part.shape[1]):
                screen += np.abs(part[:, d, None] - c[None, :, d]) ** p
            most = limit ** p * (1 + 1e-9)
            slack = 1e-12 * np.abs(np.where(np.isfinite(most), most, 0.0))
        if exclude_self:
            screen[qid[s:s + step, None] == cid[None, :]] = np.inf
        if np.isinf(most).any() and len(c) > k:
            kth = np.partition(screen, k - 1, axis=1)[:, k - 1]
            most = np.minimum(most, kth + 1e-9 * np.abs(kth))
        rows, cols = np.nonzero(screen <= (most + 2 * slack)[:, None])
        distance = length(np.abs(part[rows] - c[cols]), p)
        if exclude_self:
            distance[qid[rows + s] == cid[cols]] = np.inf
        real = np.isfinite(distance)
        rows, cols, distance = rows[real], cols[real], distance[real]
        rows, cols, distance = first_ranks(rows, cols, distance, cid, k)
        found.append((rows + s, cols, distance))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found))


def first_ranks(rows: np.ndarray, cols: np.ndarray, distance: np.ndarray, cid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k pairs of every query by distance, ties by corpus key; in the order of queries."""
    order = np.lexsort((cid[cols], distance, rows))
    rows, cols, distance = rows[order], cols[order], distance[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], cols[keep], distance[keep]


def box_gaps(part: np.ndarray, low: np.ndarray, high: np.ndarray, p: float) -> np.ndarray:
    """How far each vector is from each box, given by its bounds; 0 inside."""
    gap = np.zeros((len(part), len(low)))
    for d in range(part.shape[1]):
        x = part[:, d, None]
        gap += np.maximum(np.maximum(low[None, :, d] - x, x - high[None, :, d]), 0.0) ** p
    return gap ** (1.0 / p)


def nearest_by_leaves(q: np.ndarray, qid: np.ndarray, c: np.ndarray, cid: np.ndarray, within: np.ndarray, k: int, p: float,
                      exclude_self: bool, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The result of ``nearest``; a query meets only those leaves of the corpus that come near enough."""
    leaves = math.ceil(len(c) / leaf_rows)
    if leaves < 3 or not len(q):
        return nearest(q, qid, c, cid, within, k, p, exclude_self)
    cuts = learn_cuts(c[::max(1, len(c) // (leaves * SAMPLE_PER_REGION))], leaves)
    placed = place(cuts, c)
    order = np.argsort(placed, kind="stable")
    names, starts = np.unique(placed[order], return_index=True)
    c, cid, ends = c[order], cid[order], np.append(starts[1:], len(order))
    low, high = np.minimum.reduceat(c, starts), np.maximum.reduceat(c, starts)
    own = np.minimum(np.searchsorted(names, place(cuts, q)), len(names) - 1)
    within, found = within.copy(), []

    def visit(at: np.ndarray, leaf: int) -> None:
        if not len(at):
            return
        here = slice(starts[leaf], ends[leaf])
        rows, cols, distance = nearest(q[at], qid[at], c[here], cid[here], within[at], k, p, exclude_self)
        found.append((at[rows], cols + starts[leaf], distance))
        # With k rows found, none farther than the last of them is needed.
        count = np.bincount(rows, minlength=len(at))
        full = count >= k
        within[at[full]] = np.minimum(within[at[full]], distance[np.cumsum(count)[full] - 1])

    for leaf in range(len(names)):
        visit(np.flatnonzero(own == leaf), leaf)
    for leaf in range(len(names)):
        gap = box_gaps(q, low[leaf:leaf + 1], high[leaf:leaf + 1], p)[:, 0]
        visit(np.flatnonzero((gap <= within * (1 + 1e-9)) & (own != leaf)), leaf)
    rows, cols, distance = first_ranks(*map(np.concatenate, zip(*found)), cid, k)
    return rows, order[cols], distance


def _meet(visits: DataFrame, corpus: DataFrame, run, schema: str, crowd: int) -> DataFrame:
    """``run`` on the visitors and the rows of each region; each ``crowd`` of visitors is met in a task of its own."""
    crowds = F.broadcast(visits.groupBy("region").agg(F.ceil(F.count("*") / crowd).cast("int").alias("parts")))
    left = visits.join(crowds, "region").withColumn("part", F.pmod(F.xxhash64("qid"), "parts").cast("int")).drop("parts")
    right = corpus.join(crowds, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return left.groupBy("region", "part").cogroup(right.groupBy("region", "part")).applyInArrow(run, schema)


def region_knn(queries: DataFrame, corpus: DataFrame, q_key: str, c_key: str, vec: str, k: int, p: float = 2.0,
               exclude_self: bool = False, max_visits: int | None = None, region_rows: int | None = None) -> DataFrame:
    """qid, rank, neighbor, distance: the k nearest corpus rows of every query, ties by neighbour key.

    With ``max_visits`` a query visits at most that many other regions, nearest first, and
    the result is approximate; a query whose own region holds fewer than k rows visits all it needs.
    """
    qtype, ctype = queries.schema[q_key].dataType, corpus.schema[c_key].dataType
    queries = queries.select(F.col(q_key).alias("qid"), F.col(vec).cast("array<double>").alias("v"))
    # Of equal vectors only the first k keys can ever be chosen.
    same = Window.partitionBy("v").orderBy("cid")
    corpus = stored(
        corpus.select(F.col(c_key).alias("cid"), F.col(vec).cast("array<double>").alias("v"))
        .withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + int(exclude_self)).drop("n"), "corpus")
    rows = corpus.count()
    wanted = max(rows / WIDE_ROWS, min(WIDE_REGIONS, rows / REGION_ROWS)) if region_rows is None else rows / region_rows
    regions = min(MAX_REGIONS, max(1, math.ceil(wanted)))
    # The rows of a region are sent once for each crowd, so a crowd is no smaller than a region.
    crowd = max(4 * REGION_ROWS, rows // regions)
    one_in = max(1, rows // (regions * SAMPLE_PER_REGION))
    sample = corpus.where(F.pmod(F.xxhash64("cid"), F.lit(one_in)) == 0).select("v").limit(2 * regions * SAMPLE_PER_REGION).toArrow()
    cuts = learn_cuts(matrix(sample["v"]), regions) if len(sample) else np.zeros((0, 4))

    @F.arrow_udf("int")
    def region(v: pa.Array) -> pa.Array:
        return pa.array(place(cuts, matrix(pa.chunked_array([v]))), pa.int32())

    placed = corpus.withColumn("region", region("v"))
    size = F.posexplode("v").alias("i", "x")
    bounds = placed.select("region", size).groupBy("region", "i").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("region", "i").toPandas()
    names = bounds["region"].unique()
    low, high = (bounds[c].to_numpy().reshape(len(names), -1) for c in ("low", "high"))

    def own_region(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        q, c = matrix(visitors["v"]), matrix(residents["v"])
        qid, cid = (t.to_numpy() for t in (visitors["qid"], residents["cid"]))
        at, near, distance = nearest_by_leaves(q, qid, c, cid, np.full(len(q), np.inf), k, p, exclude_self)
        count = np.bincount(at, minlength=len(q))
        within = np.full(len(q), np.inf)
        ends = np.cumsum(count)
        full = count >= k
        within[full] = distance[ends[full] - 1]
        here = visitors["region"][0].as_py() if len(q) else -1
        others = []
        for s in range(0, len(q), 1024):
            gap = box_gaps(q[s:s + 1024], low, high, p)
            open_ = (gap <= within[s:s + 1024, None] * (1 + 1e-9)) & (names != here)[None, :]
            for i, row in enumerate(open_):
                visit = np.nonzero(row)[0]
                if max_visits is not None and len(visit) > max_visits and full[s + i]:
                    visit = visit[np.argsort(gap[i, visit], kind="stable")[:max_visits]]
                others.append(names[visit])
        starts = pa.array(np.concatenate([[0], ends]), pa.int32())
        near_rows = pa.StructArray.from_arrays([pa.array(distance), residents["cid"].combine_chunks().take(pa.array(near))], ["distance", "neighbor"])
        return pa.table({"qid": visitors["qid"], "v": visitors["v"], "within": pa.array(within),
                         "near": pa.ListArray.from_arrays(starts, near_rows), "others": pa.array(others, pa.list_(pa.int32()))})

    def other_region(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        qid, cid = (t.to_numpy() for t in (visitors["qid"], residents["cid"]))
        at, near, distance = nearest_by_leaves(matrix(visitors["v"]), qid, matrix(residents["v"]), cid, visitors["within"].to_numpy(), k, p, exclude_self)
        return pa.table({"qid": visitors["qid"].combine_chunks().take(pa.array(at)), "distance": pa.array(distance),
                         "neighbor": residents["cid"].combine_chunks().take(pa.array(near))})

    q, c = qtype.simpleString(), ctype.simpleString()
    first = stored(_meet(queries.withColumn("region", region("v")), placed, own_region, f"qid {q}, v array<double>, within double, "
                                                    f"near array<struct<distance:double,neighbor:{c}>>, others array<int>", crowd), "nearest")
    visits = first.select("qid", "v", "within", F.explode("others").alias("region"))
    far = _meet(visits, placed, other_region, f"qid {q}, distance double, neighbor {c}", crowd)
    together = first.select("qid", F.inline("near")).unionByName(far)
    order = Window.partitionBy("qid").orderBy("distance", "neighbor")
    return together.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "qid", "rank", "neighbor", "distance")
