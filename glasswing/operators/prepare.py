"""Schema inference and preparation of training tables.

Inference (target, task, categories, numeric columns) reads per-column
statistics in one pass; those statistics are schema-sized, so the decision
itself may be made on the driver.  Everything that touches rows (splits,
sampling, scaling, encodings, imputation) stays a Spark plan.

Randomness is a hash of a seed and the row key (see ``uniform``), never
``rand()``: a split or a sample is the same on every rerun and every cluster.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glasswing.functions.columns import clean, uniform
from glasswing.operators.quantiles import grouped_median

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, INTEGRAL):
        return "integer"
    if isinstance(dtype, FLOATING):
        return "float"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: data_type, rows, non-null count, exact distinct non-null values,
    whether all values are whole numbers, whether all lie in {0, 1}, mean and
    sample sd.  NaN counts as NULL; text is compared exactly."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        numeric = _kind(types[c]) in ("integer", "float", "boolean")
        num = clean(F.col(c).cast("double")) if numeric else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if numeric else F.col(c).cast("string")
        parts.append(F.struct(F.lit(c).alias("column"), num.alias("num"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*parts)))
    present = F.col("num").isNotNull() | F.col("txt").isNotNull()
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(present).alias("n_present"),
        F.coalesce(F.bool_and(F.when(F.col("num").isNotNull(), F.col("num") == F.floor("num"))), F.lit(True)).alias("all_whole"),
        F.coalesce(F.bool_and(F.when(F.col("num").isNotNull(), F.col("num").isin(0.0, 1.0))), F.lit(True)).alias("all_binary"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("sd"),
    )
    distinct = (
        long.where(present).groupBy("column", "num", "txt").agg(F.lit(1).alias("_one"))
        .groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    )
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c].simpleString(), _kind(types[c]), i) for i, c in enumerate(cols)],
        "column string, data_type string, kind string, position int",
    )
    return (
        type_rows.join(moments, "column", "left").join(distinct, "column", "left")
        .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0).cast("long")))
    )


def infer_task(stats: DataFrame, max_classes: int = 20) -> DataFrame:
    """Classification when a column has at most ``max_classes`` distinct values and
    is boolean, integral or text; floating columns are always regression."""
    cls = (F.col("n_distinct") <= max_classes) & F.col("kind").isin("boolean", "integer", "string")
    return stats.select(
        "column", "data_type", "n_distinct",
        F.when(cls, "classification").otherwise("regression").alias("task"),
    )


def detect_categoricals(stats: DataFrame, max_ratio: float = 0.05, max_levels: int = 20) -> DataFrame:
    """Categorical columns with the first rule that applies (string, few integer
    levels, or few whole-number float levels that are not a 0/1 flag)."""
    ratio = F.col("n_distinct") / F.col("n_rows")
    reason = (
        F.when(F.col("kind") == "string", "string")
        .when((F.col("kind") == "integer") & (F.col("n_distinct") <= max_levels), "few_levels")
        .when(
            (F.col("kind") == "float") & F.col("all_whole") & ~F.col("all_binary")
            & (F.col("n_distinct") <= max_levels) & (ratio <= max_ratio),
            "whole_floats",
        )
    )
    return stats.select("column", "n_distinct", reason.isNotNull().alias("is_categorical"), reason.alias("reason"))


def numeric_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns whose every non-null value reads as a double (one scan)."""
    checks = [
        F.count_if(F.col(c).isNotNull() & F.col(c).cast("string").try_cast("double").isNull()).alias(c)
        for c in cols
    ]
    row = df.agg(*checks).first()
    return [c for c in cols if row[c] == 0]


def numeric_view(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The key plus every all-numeric column, as doubles with NaN as NULL."""
    keep = numeric_columns(df, cols)
    return df.select(key, *[clean(F.col(c).cast("string").try_cast("double") if not _is_num(df, c) else F.col(c)).alias(c) for c in keep])


def _is_num(df: DataFrame, c: str) -> bool:
    return _kind(df.schema[c].dataType) in ("integer", "float", "boolean")


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each equally likely.

    Rows are ordered by a hash of (seed, key) and the first n kept; Spark runs
    this as a per-partition top-n followed by one small merge.
    """
    u = uniform(seed, key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def label_encode(df: DataFrame, column: str) -> DataFrame:
    """level, code (0-based, code-point order) and row count per non-null level."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per level; the ordering window runs over the level table only.
    return counts.select("level", (F.row_number().over(Window.orderBy("level")) - 1).cast("int").alias("code"), "n")


def seeded_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'test' with probability ``test_size`` from a hash of seed and key."""
    return df.withColumn("split", F.when(uniform(seed, key) < test_size, "test").otherwise("train"))


def standardize(df: DataFrame, cols: list[str], is_train, keep: list[str]) -> DataFrame:
    """(x - mean) / sd with population moments fitted on training rows; sd 0 -> 1."""
    stats = df.where(is_train).agg(
        *[F.avg(clean(c)).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(clean(c)).alias(f"_s_{c}") for c in cols],
    ).withColumn("_j", F.lit(1))
    joined = df.withColumn("_j", F.lit(1)).join(F.broadcast(stats), "_j")
    out = [
        (
            (clean(c) - F.col(f"_m_{c}"))
            / F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        ).alias(c)
        for c in cols
    ]
    return joined.select(*keep, *out)


def category_target_stats(df: DataFrame, category: str, target: str) -> DataFrame:
    """Count and mean target per level, ranked by mean (ties by level)."""
    stats = (
        df.where(F.col(category).isNotNull() & clean(target).isNotNull())
        .groupBy(F.col(category).alias("level"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(clean(target)).alias("mean"))
    )
    return stats.select(
        "level", "n", "mean",
        F.row_number().over(Window.orderBy(F.col("mean").desc(), F.col("level"))).cast("int").alias("rank"),
    )


def target_encode(df: DataFrame, key: str, category: str, stats: DataFrame, global_mean: DataFrame) -> DataFrame:
    """Attach the training mean of each row's level; unseen or NULL levels get the
    global training mean and ``unseen`` = true."""
    s = stats.select(F.col("level").alias("_lvl"), F.col("mean").alias("_mean"))
    g = global_mean.select(F.col("mean").alias("_gmean")).withColumn("_j", F.lit(1))
    joined = (
        df.join(s, df[category] == s["_lvl"], "left")
        .withColumn("_j", F.lit(1))
        .join(F.broadcast(g), "_j")
    )
    return joined.select(
        key,
        F.col(category).alias("level"),
        F.coalesce("_mean", "_gmean").alias("encoded"),
        F.col("_mean").isNull().alias("unseen"),
    )


def ordered_target_encode(df: DataFrame, key: str, category: str, target: str, a: float = 1.0,
                          buckets: int = 64) -> DataFrame:
    """Smoothed mean target of the earlier rows (by ``key``) of the same level.

    encoded = (sum of earlier targets + a * prior) / (earlier rows + a), with the
    prior the overall mean.  A NULL level is a level of its own.

    One window per level would put a large level on one task, so the key range
    is cut into ``buckets`` ordered buckets: a running sum over the small
    (level, bucket) table gives each bucket's offset, and the window inside a
    (level, bucket) only sees that bucket's rows.
    """
    rows = df.select(
        F.col(key).alias("_key"),
        F.col(category).alias("level"),
        F.col(category).isNull().alias("_null"),
        F.coalesce(F.col(category), F.lit("")).alias("_lv"),
        clean(target).alias("_y"),
    ).where(F.col("_y").isNotNull())
    bounds = rows.agg(F.min("_key").alias("_lo"), F.max("_key").alias("_hi"), F.avg("_y").alias("_prior")).first()
    lo, hi, prior = bounds["_lo"], bounds["_hi"], bounds["_prior"]
    if lo is None:
        return rows.select(F.col("_key").alias(key), "level", F.lit(0).cast("long").alias("earlier"),
                           F.lit(None).cast("double").alias("encoded"))
    width = max(1, (int(hi) - int(lo)) // buckets + 1)
    rows = rows.withColumn("_b", F.floor((F.col("_key") - F.lit(int(lo))) / F.lit(width)).cast("int"))
    per_bucket = rows.groupBy("_null", "_lv", "_b").agg(F.count(F.lit(1)).alias("_bn"), F.sum("_y").alias("_bs"))
    wb = Window.partitionBy("_null", "_lv").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_null", "_lv", "_b",
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bs").over(wb), F.lit(0.0)).alias("_os"),
    )
    wr = Window.partitionBy("_null", "_lv", "_b").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.select(
        "*",
        F.coalesce(F.count("_y").over(wr), F.lit(0)).alias("_in"),
        F.coalesce(F.sum("_y").over(wr), F.lit(0.0)).alias("_is"),
    )
    joined = inner.join(offsets, ["_null", "_lv", "_b"])
    earlier = (F.col("_on") + F.col("_in")).cast("long")
    total = F.col("_os") + F.col("_is")
    return joined.select(
        F.col("_key").alias(key),
        "level",
        earlier.alias("earlier"),
        ((total + F.lit(a * prior)) / (earlier + F.lit(a))).alias("encoded"),
    )


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Per column: NULL count (NaN as NULL) and an approximate median that is one
    of the column's values, with rank error at most n / accuracy."""
    agg = df.agg(
        *[F.count_if(clean(c).isNull()).alias(f"_n_{c}") for c in cols],
        *[F.percentile_approx(clean(c), 0.5, accuracy).alias(f"_m_{c}") for c in cols],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"_n_{c}").cast("long").alias("n_filled"),
                        F.col(f"_m_{c}").cast("double").alias("fill_value"),
                    )
                    for c in cols
                ]
            )
        )
    )


def fill_with(df: DataFrame, fills: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL and NaN of each column by its value in ``fills(column, fill_value)``.

    ``fills`` has one row per column (schema-sized), so its values are read on the
    driver and applied as literals: the row scan needs no join.
    """
    values = {r["column"]: r["fill_value"] for r in fills.collect()}
    return df.select(
        *[
            (F.coalesce(clean(c), F.lit(values.get(c)).cast("double")).alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )


def exact_median_fills(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, fill_value`` with the exact median of each numeric column."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in cols])))
    return grouped_median(long, ["column"], "value").select("column", F.col("median").alias("fill_value"))


# Words that a column to be predicted often ends in.
OUTCOMES = frozenset("target label class outcome price value score y".split())


def target_fitness(stats, n_columns: int) -> float:
    """How well a column would serve as the target, from 0 to 1.

    The product of four shares, so one bad property rules a column out: can anything
    be learned from its values, does its name read like an outcome, how late does it
    stand, and is it easy to predict by type?
    """
    rows, distinct = max(stats["n_rows"] or 0, 1), stats["n_distinct"] or 0
    last_word = re.findall("[a-z0-9]+", stats["column"].lower())[-1:]
    counted = stats["kind"] in ("integer", "string")
    # A constant teaches nothing, and a key has no repeated values to learn from.
    learnable = 0.0 if distinct < 2 else 0.02 if last_word == ["id"] else 1 - 0.95 * min(1.0, distinct / rows) ** 4 if counted else 1.0
    named = 1.0 if OUTCOMES.intersection(last_word) else 0.35
    late = 0.5 + 0.5 * (stats["position"] + 1) / n_columns
    return learnable * named * late * (0.7 if stats["kind"] == "string" else 1.0)


def infer_target(df: DataFrame, explicit: str | None = None) -> DataFrame:
    """column, position, score, chosen, confidence for every column of ``df``.

    The fittest column is chosen, the later one on ties, unless the caller names one.
    Confidence compares it with the runner-up.
    """
    if explicit is not None and explicit not in df.columns:
        raise ValueError(f"target column {explicit!r} is not in the table")
    stats = sorted(column_stats(df, df.columns).collect(), key=lambda r: r["position"])
    ranked = sorted(((target_fitness(r, len(stats)), r["position"], r["column"]) for r in stats), reverse=True)
    best, second = ranked[0][0], ranked[1][0] if len(ranked) > 1 else 0.0
    share = best / (best + second) if best else 0.0
    chosen = explicit or ranked[0][2]
    confidence = "HIGH" if explicit else "LOW" if best < 0.1 or share < 0.55 else "HIGH" if share >= 0.65 else "MEDIUM"
    data = [(name, place, fit, name == chosen, confidence if name == chosen else None) for fit, place, name in sorted(ranked, key=lambda r: r[1])]
    return df.sparkSession.createDataFrame(data, "column string, position int, score double, chosen boolean, confidence string")
