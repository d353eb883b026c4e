"""Image collections stored as rows (``image_id, shape, pixels`` flat).

Everything that looks at pixels is reduced inside the row first (layout
reordering, grey conversion, per-image moments and bin counts, the 8x8
average hash) so that shuffles carry a few numbers per image, never one row
per pixel.  Randomised augmentation runs on Arrow batches with numpy, seeded
by the image key so that every rerun produces the same copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasswing.operators.health import bin_edge

CHANNEL_COUNTS = (1, 3, 4)
# Tasks look at images in stacks of about this many values.
VALUES = 1 << 20


def layout(shape="shape") -> Column:
    """'chw', 'hwc' or 'grey' from a 2- or 3-entry shape."""
    s = F.col(shape) if isinstance(shape, str) else shape
    a, b, c = F.element_at(s, 1), F.element_at(s, 2), F.element_at(s, 3)
    three = (
        F.when(a.isin(*CHANNEL_COUNTS) & (a < b), "chw").when(c.isin(*CHANNEL_COUNTS), "hwc").otherwise("chw")
    )
    return F.when(F.size(s) == 2, "grey").otherwise(three)


def to_chw(images: DataFrame, class_index: dict[str, int]) -> DataFrame:
    """image_id, split, label, layout, channels, height, width, pixels (channel-first)."""
    s = F.col("shape")
    lay = layout(s)
    a, b, c = F.element_at(s, 1), F.element_at(s, 2), F.element_at(s, 3)
    df = images.select(
        "image_id", "split", "class_name", "pixels", lay.alias("layout"),
        F.when(lay == "grey", 1).when(lay == "chw", a).otherwise(c).cast("int").alias("channels"),
        F.when(lay == "grey", a).when(lay == "chw", b).otherwise(a).cast("int").alias("height"),
        F.when(lay == "grey", b).when(lay == "chw", c).otherwise(b).cast("int").alias("width"),
    )
    hw = F.col("height") * F.col("width")
    n = F.col("channels") * hw
    # A channel stored last takes every channels-th value.
    reorder = F.flatten(F.transform(
        F.sequence(F.lit(1), F.col("channels")),
        lambda first: F.transform(F.sequence(first, n, F.col("channels")), lambda i: F.element_at("pixels", i)),
    ))
    pixels = F.when(F.col("layout") == "hwc", reorder).otherwise(F.col("pixels"))
    keys, vals = list(class_index), list(class_index.values())
    lookup = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in vals]))
    return df.select(
        "image_id", "split", F.element_at(lookup, F.col("class_name")).cast("int").alias("label"),
        "layout", "channels", "height", "width", pixels.cast("array<float>").alias("pixels"),
    )


def class_index(images: DataFrame) -> dict[str, int]:
    """Class folder name -> 0-based position in code-point order (one entry per class)."""
    names = sorted(r["class_name"] for r in images.select("class_name").distinct().collect())
    return {n: i for i, n in enumerate(names)}


def shapes(chw: DataFrame, small: int = 32) -> DataFrame:
    agg = chw.groupBy("layout", "channels", "height", "width").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(
        "layout", "channels", "height", "width", "n",
        (F.col("width") / F.col("height")).alias("aspect"),
        (F.col("height") != F.col("width")).alias("non_square"),
        ((F.col("height") < small) | (F.col("width") < small)).alias("small"),
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``VALUES`` values, whatever the size of an image."""
    for batch in batches:
        longest = pc.max(pc.list_value_length(batch.column("pixels"))).as_py() or 1
        step = max(1, VALUES // longest)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Images of one size together: their rows, and their values as images x channels x height x width."""
    for part in _chunks(batches):
        sizes = np.stack([*(part.column(c).to_numpy() for c in ("channels", "height", "width")), pc.list_value_length(part.column("pixels")).to_numpy()], axis=1)
        for kind in np.unique(sizes, axis=0):
            rows = part.filter(pa.array((sizes == kind).all(axis=1)))
            shape, length = kind[:3].tolist(), int(kind[3])
            values = rows.column("pixels").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield rows, values.reshape(rows.num_rows, length)[:, : int(np.prod(shape))].reshape(-1, *shape)


def _sums(x: np.ndarray) -> dict[str, list]:
    """Count, sums and range of some values; as in Spark, NaN is the largest number."""
    return {"n": [x.size], "s": [float(x.sum())], "ss": [float((x * x).sum())], "mn": [float(np.fmin.reduce(x, axis=None))], "mx": [float(x.max())]}


SUMS = "n long, s double, ss double, mn double, mx double"


def pooled_moments(images: DataFrame, arr: str = "pixels") -> DataFrame:
    """One row: n, min, max, mean, population var over all values of all arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _chunks(batches):
            x = part.column("pixels").flatten().drop_null().to_numpy().astype(np.float64)
            if len(x):
                yield pa.RecordBatch.from_pydict(_sums(x))

    agg = images.select(F.col(arr).alias("pixels")).mapInArrow(run, SUMS).agg(
        F.sum("n").alias("n"), F.sum("s").alias("_s"), F.sum("ss").alias("_ss"), F.min("mn").alias("min"), F.max("mx").alias("max"))
    mean = F.col("_s") / F.col("n")
    return agg.select("n", "min", "max", mean.alias("mean"),
                      F.greatest(F.col("_ss") / F.col("n") - mean * mean, F.lit(0.0)).alias("var"))


def pixel_range(images: DataFrame) -> DataFrame:
    m = pooled_moments(images)
    unit = (F.col("min") >= 0) & (F.col("max") <= 1.01)
    std = (F.col("min") >= -2.5) & (F.col("max") <= 2.5) & (F.abs("mean") < 0.5)
    raw = (F.col("min") >= 0) & (F.col("max") <= 255)
    verdict = F.when(unit, "unit").when(std, "standardised").when(raw, "raw").otherwise("unusual")
    return m.select(
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"), "mean",
        F.sqrt("var").alias("sd"), verdict.alias("verdict"), verdict.isin("raw", "unusual").alias("warn"),
    )


def channel_stats(chw: DataFrame, tol: float = 1e-4, warn_pct: float = 20.0) -> DataFrame:
    low, high = pooled_moments(chw).select("min", "max").first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, images in _stacks(batches):
            for channel in range(images.shape[1]):
                x = images[:, channel]
                if x.size:
                    sat = np.count_nonzero((np.abs(x - low) <= tol) | (np.abs(x - high) <= tol))
                    yield pa.RecordBatch.from_pydict({"channel": pa.array([channel], pa.int32()), **_sums(x), "sat": [sat]})

    per = chw.select("channels", "height", "width", "pixels").mapInArrow(run, f"channel int, {SUMS}, sat long")
    agg = per.groupBy("channel").agg(
        F.sum("n").cast("long").alias("n"), F.sum("s").alias("_s"), F.sum("ss").alias("_ss"),
        F.min("mn").alias("min"), F.max("mx").alias("max"), F.sum("sat").alias("_sat"),
    )
    mean = F.col("_s") / F.col("n")
    pct = 100.0 * F.col("_sat") / F.col("n")
    return agg.select(
        "channel", "n", mean.alias("mean"),
        F.sqrt(F.greatest(F.col("_ss") / F.col("n") - mean * mean, F.lit(0.0))).alias("sd"),
        "min", "max", pct.alias("saturated_pct"), (pct > warn_pct).alias("warn"),
    )


def intensity_histogram(chw: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of grey values (the channel mean at every position) in equal-width bins.

    Pixels are read twice, for the range and for the counts; tasks hand on a few numbers each.
    """
    def greys(batches):
        for _, stack in _stacks(batches):
            total = np.zeros((len(stack), *stack.shape[2:]))
            for channel in range(stack.shape[1]):
                total += stack[:, channel]
            grey = (total / stack.shape[1]).ravel()
            yield grey[~np.isnan(grey)]

    def ranges(batches):
        found = [(float(g.min()), float(g.max())) for g in greys(batches) if len(g)]
        if found:
            low, high = zip(*found)
            yield pa.RecordBatch.from_pydict({"lo": [min(low)], "hi": [max(high)]})

    images = chw.select("channels", "height", "width", "pixels")
    lo, hi = images.mapInArrow(ranges, "lo double, hi double").agg(F.min("lo"), F.max("hi")).first()
    if lo is not None and lo == hi:
        lo, hi = lo - 0.5, hi + 0.5

    def count(batches):
        n = np.zeros(bins, dtype=np.int64)
        if lo is not None:
            edges = np.append(lo + np.arange(bins) * ((hi - lo) / bins), hi)
            for g in greys(batches):
                n += np.bincount(np.clip(np.searchsorted(edges, g, side="right") - 1, 0, bins - 1), minlength=bins)
        yield pa.RecordBatch.from_pydict({"bin": pa.array(range(bins), pa.int32()), "n": pa.array(n)})

    counts = images.mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    low, high = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    out = chw.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left").select(
        "bin", bin_edge(low, high, F.col("bin"), bins).alias("lo"), bin_edge(low, high, F.col("bin") + 1, bins).alias("hi"),
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy()
    total = F.sum("n").over(w)
    end = F.max(F.when(F.col("bin").isin(0, bins - 1), F.col("n"))).over(w)
    middle = F.sum(F.when(F.col("bin").isin(bins // 2 - 1, bins // 2), F.col("n")).otherwise(0)).over(w)
    verdict = F.when(end > 0.4 * total, "skewed").when(middle < 0.05 * total, "bimodal").otherwise("ok")
    return out.withColumn("verdict", verdict)


def near_duplicates(chw: DataFrame, size: int = 8) -> DataFrame:
    """Images grouped by equal 64-bit average hash.

    The hash is grey (channel mean), a bilinear resize to size x size with
    corners aligned (cell (r, c) samples y = r(H-1)/(size-1), x = c(W-1)/(size-1)),
    then one bit per cell above the mean of the cells, read row by row with
    the first cell most significant, as a signed 64-bit integer.  It is
    computed with numpy over Arrow batches; only (id, hash) pairs are shuffled.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stack in _stacks(batches):
            grey = stack.mean(axis=1)
            h, w = grey.shape[1:]
            y, x = np.arange(size) * (h - 1) / (size - 1), np.arange(size) * (w - 1) / (size - 1)
            y0, x0 = np.floor(y).astype(int), np.floor(x).astype(int)
            y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
            wy, wx = (y - y0)[:, None], (x - x0)[None, :]
            at = lambda r, c: grey[:, r[:, None], c[None, :]]
            cells = (1 - wy) * (1 - wx) * at(y0, x0) + (1 - wy) * wx * at(y0, x1) + wy * (1 - wx) * at(y1, x0) + wy * wx * at(y1, x1)
            cells = np.ascontiguousarray(cells).reshape(len(cells), -1)
            found = np.zeros(len(cells), np.uint64)
            for bit in (cells > cells.mean(axis=1, keepdims=True)).T:
                found = (found << np.uint64(1)) | bit.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("image_id"), pa.array(found.view(np.int64))], names=["image_id", "hash"])

    hashed = chw.select("image_id", "channels", "height", "width", "pixels").mapInArrow(hashes, "image_id bigint, hash bigint")
    groups = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("image_id")).alias("image_ids"))
    totals = groups.agg((F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicates"), F.lit(1).alias("_j"))
    return groups.where(F.col("n") >= 2).withColumn("_j", F.lit(1)).join(F.broadcast(totals), "_j").select(
        "hash", "n", "image_ids", "duplicates"
    )


def normalize(chw: DataFrame, clamp: float = 2.5, eps: float = 1e-5) -> DataFrame:
    """Dataset-wide (x - mean) / (sample sd + eps), clamped to [-clamp, clamp]."""
    m = pooled_moments(chw).select(
        F.col("mean").alias("_mean"),
        F.sqrt(F.col("var") * F.col("n") / (F.col("n") - 1)).alias("_sd"),
        F.lit(1).alias("_j"),
    )
    j = chw.withColumn("_j", F.lit(1)).join(F.broadcast(m), "_j")
    px = F.transform("pixels", lambda v: F.greatest(F.least((v - F.col("_mean")) / (F.col("_sd") + eps), F.lit(clamp)),
                                                    F.lit(-clamp)).cast("float"))
    return j.select("image_id", "split", "label", "channels", "height", "width", px.alias("pixels"))


def augment(chw: DataFrame, seed: int = 42, copies: int = 1, pad: int = 4, flip_p: float = 0.5,
            degrees: float = 15.0, shift: float = 0.1, jitter: float = 0.2, hue: float = 0.05) -> DataFrame:
    """Seeded augmented copies: padded random crop, horizontal flip, rotation and
    shift (nearest sampling), and brightness/contrast/saturation/hue jitter.

    The random stream of each copy is seeded by (seed, image_id, copy), so the
    result does not depend on partitioning or task order.
    """
    import pandas as pd

    def one(px, c, h, w, rng):
        img = np.asarray(px, dtype=np.float64).reshape(c, h, w)
        lo, hi = float(img.min()), float(img.max())
        padded = np.pad(img, ((0, 0), (pad, pad), (pad, pad)), mode="constant")
        oy, ox = rng.integers(0, 2 * pad + 1, size=2)
        img = padded[:, oy:oy + h, ox:ox + w]
        if rng.random() < flip_p:
            img = img[:, :, ::-1]
        ang = np.deg2rad(rng.uniform(-degrees, degrees))
        ty, tx = rng.uniform(-shift, shift) * h, rng.uniform(-shift, shift) * w
        yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
        cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
        sy = np.cos(ang) * (yy - cy - ty) + np.sin(ang) * (xx - cx - tx) + cy
        sx = -np.sin(ang) * (yy - cy - ty) + np.cos(ang) * (xx - cx - tx) + cx
        iy, ix = np.rint(sy).astype(int), np.rint(sx).astype(int)
        inside = (iy >= 0) & (iy < h) & (ix >= 0) & (ix < w)
        out = np.zeros_like(img)
        out[:, inside] = img[:, iy[inside], ix[inside]]
        b = 1 + rng.uniform(-jitter, jitter)
        k = 1 + rng.uniform(-jitter, jitter)
        mean = out.mean()
        out = (out * b - mean) * k + mean
        if c == 3:
            s = 1 + rng.uniform(-jitter, jitter)
            grey = out.mean(axis=0, keepdims=True)
            out = (out - grey) * s + grey
            shift_h = rng.uniform(-hue, hue)
            out = np.roll(out, 1, axis=0) * abs(shift_h) + out * (1 - abs(shift_h))
        return np.clip(out, lo, hi).astype(np.float32).ravel()

    def run(batches):
        for b in batches:
            rows = []
            for r in b.itertuples(index=False):
                for k in range(copies):
                    rng = np.random.default_rng([seed, int(r.image_id) & 0x7FFFFFFFFFFFFFFF, k])
                    rows.append((r.image_id, k, r.split, r.label, r.channels, r.height, r.width,
                                 one(r.pixels, r.channels, r.height, r.width, rng)))
            yield pd.DataFrame(rows, columns=["image_id", "copy", "split", "label", "channels", "height", "width", "pixels"])

    schema = ("image_id bigint, copy int, split string, label int, channels int, height int, width int, "
              "pixels array<float>")
    return chw.select("image_id", "split", "label", "channels", "height", "width", "pixels").mapInPandas(run, schema)
