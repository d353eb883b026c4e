"""Dataset health checks on tables: missing values, balance, spread, correlation,
size, duplicates, outliers, profiles and histograms.

Each check is one or two scans.  Per-column work is expressed in long form
(``inline`` of an array of structs) so that a wide table becomes a hash
aggregation keyed by column name rather than one expression per column and
statistic; statistics that a second pass needs are joined back as a broadcast
of one row per column, whose size is bounded by the schema.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.functions.columns import EPS, clean
from glasswing.operators.quantiles import grouped_median


def _long(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., column, value) with value the column as double, NaN as NULL."""
    keep = keep or []
    arr = F.array(*[F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in cols])
    return df.select(*keep, F.inline(arr))


def missing_values(df: DataFrame, cols: list[str], numeric: list[str], critical_pct: float = 30.0) -> DataFrame:
    """Null (and, for numbers, NaN) counts per column; only columns with any."""
    exprs = []
    for c in cols:
        miss = F.col(c).isNull()
        if c in numeric:
            miss = miss | F.isnan(F.col(c).cast("double"))
        exprs.append(F.count_if(miss).alias(c))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    long = agg.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n")) for c in cols])),
    )
    pct = F.lit(100.0) * F.col("n") / F.col("_rows")
    return (
        long.where(F.col("n") > 0)
        .select(
            "column",
            F.col("n").cast("long").alias("n"),
            pct.alias("pct"),
            F.when(pct > critical_pct, "CRITICAL").otherwise("WARNING").alias("severity"),
        )
    )


def class_balance(df: DataFrame, label: str, critical: float = 10.0, warning: float = 3.0) -> DataFrame:
    """Class counts, shares and the largest/smallest ratio with a severity."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The class table has one row per class, so a global window over it is small.
    w = Window.partitionBy()
    ratio = F.max("n").over(w) / F.min("n").over(w)
    return counts.select(
        label,
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        ratio.cast("double").alias("ratio"),
    ).withColumn(
        "severity",
        F.when(F.col("ratio") > critical, "CRITICAL").when(F.col("ratio") > warning, "WARNING").otherwise("OK"),
    )


def target_summary(df: DataFrame, target: str, skew_warn: float = 2.0) -> DataFrame:
    """n, min, max, mean, population sd, exact median and moment skewness."""
    vals = df.select(clean(target).alias("value")).where(F.col("value").isNotNull())
    moments = vals.agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd"),
        F.skewness("value").alias("_g1"),
    )
    med = grouped_median(vals.withColumn("_k", F.lit(0)), ["_k"], "value").select("median")
    # skewness() is m3 / m2^1.5; the definition here adds EPS to sd^3.
    skew = F.col("_g1") * F.pow(F.col("sd"), 3) / (F.pow(F.col("sd"), 3) + F.lit(EPS))
    skew = F.coalesce(skew, F.when(F.col("n") > 0, F.lit(0.0)))
    joined = moments.withColumn("_j", F.lit(1)).join(med.withColumn("_j", F.lit(1)), "_j", "left")
    return joined.select(
        "n", "min", "max", "mean", "sd", "median",
        skew.alias("skew"),
        F.when(F.abs(skew) > skew_warn, "WARNING").otherwise("OK").alias("severity"),
    )


def low_variance(df: DataFrame, cols: list[str], constant: float = 1e-10, warning: float = 0.01) -> DataFrame:
    """Population variance per column with a constant / near-constant grade."""
    agg = df.agg(*[F.var_pop(clean(c)).alias(c) for c in cols])
    long = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("var")) for c in cols])))
    return long.select(
        "column",
        "var",
        F.when(F.col("var") < constant, "CRITICAL").when(F.col("var") < warning, "WARNING")
        .when(F.col("var").isNotNull(), "OK").alias("severity"),
    )


def _pairs_long(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(a, b, x, y): one row per input row and column pair, values as doubles."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), clean(a).alias("x"), clean(b).alias("y"))
        for a, b in pairs
    ])))


def _pair_stats(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """a, b, r (Pearson over rows where both are present), sd_a over those rows.

    Long form keeps the expression size constant in the number of pairs, and
    the aggregation keyed by pair is partially aggregated before the shuffle.
    ``corr`` skips rows where either value is NULL; a constant side gives NULL.
    """
    long = _pairs_long(df, pairs).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("a", "b").agg(F.corr("x", "y").alias("_r"), F.stddev_pop("x").alias("sd_a"),
                                     F.stddev_pop("y").alias("sd_b"))
    r = F.when((F.col("sd_a") > 0) & (F.col("sd_b") > 0) & ~F.isnan("_r"), F.col("_r"))
    return agg.select("a", "b", r.alias("r"), "sd_a")


def correlated_pairs(df: DataFrame, cols: list[str], threshold: float = 0.85, severe: float = 0.95) -> DataFrame:
    """Pearson r of every feature pair over complete pairs; keep abs(r) > threshold."""
    stats = _pair_stats(df, list(combinations(cols, 2)))
    return stats.where(F.abs("r") > threshold).select(
        "a", "b", "r", F.when(F.abs("r") > severe, "CRITICAL").otherwise("WARNING").alias("severity")
    )


def target_correlation(df: DataFrame, cols: list[str], target: str, leak: float = 0.95, min_sd: float = 1e-10) -> DataFrame:
    """Features ranked by abs(Pearson r) with the target; leakage above ``leak``."""
    stats = _pair_stats(df, [(c, target) for c in cols]).where(F.col("sd_a") >= min_sd)
    # One row per feature: the ranking window runs over the feature table only.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("a").asc())
    return stats.select(
        F.col("a").alias("column"), "r", F.row_number().over(w).alias("rank"), (F.abs("r") > leak).alias("leak")
    )


def size_adequacy(df: DataFrame, n_features: int, rows_critical: int = 100, rows_warning: int = 500,
                  per_feature_critical: float = 5.0, per_feature_note: float = 10.0) -> DataFrame:
    """Row count and rows per feature, graded with the tabular thresholds."""
    n = df.agg(F.count(F.lit(1)).cast("double").alias("n"))
    per = F.col("n") / F.lit(float(n_features))
    return n.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("rows").alias("measure"),
                    F.col("n").alias("value"),
                    F.when(F.col("n") < rows_critical, "CRITICAL").when(F.col("n") < rows_warning, "WARNING")
                    .otherwise("OK").alias("severity"),
                ),
                F.struct(
                    F.lit("rows_per_feature").alias("measure"),
                    per.alias("value"),
                    F.when(per < per_feature_critical, "CRITICAL").when(per < per_feature_note, "NOTE")
                    .otherwise("OK").alias("severity"),
                ),
            )
        )
    )


def duplicate_rows(df: DataFrame, cols: list[str], critical_pct: float = 10.0) -> DataFrame:
    """Rows minus distinct feature tuples (grouping treats NULL = NULL, NaN = NaN)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    agg = groups.agg(F.sum("_c").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("_d"))
    dup = F.col("n") - F.col("_d")
    pct = F.lit(100.0) * dup / F.col("n")
    return agg.select(
        "n",
        dup.alias("duplicates"),
        pct.alias("pct"),
        F.when(pct > critical_pct, "CRITICAL").when(dup > 0, "WARNING").otherwise("OK").alias("severity"),
    )


def zscore_outliers(df: DataFrame, cols: list[str], z: float = 3.5, min_sd: float = 1e-10) -> DataFrame:
    """Values beyond ``z`` population standard deviations, per column."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    stats = stats.where(F.col("_s") >= min_sd)
    # One row per column: a schema-sized broadcast.
    joined = long.join(F.broadcast(stats), "column")
    zz = F.abs(F.col("value") - F.col("_m")) / F.col("_s")
    out = joined.groupBy("column").agg(F.count_if(zz > z).cast("long").alias("n"), F.max(zz).alias("max_z"))
    return out.select("column", "n", "max_z", F.when(F.col("n") > 0, "WARNING").otherwise("OK").alias("severity"))


def feature_profile(df: DataFrame, numeric: list[str], text: list[str], order: list[str] | None = None) -> DataFrame:
    """Moments of finite numbers, missing counts and exact distinct counts per column."""
    parts = [
        F.struct(
            F.lit(c).alias("column"),
            clean(c).alias("num"),
            F.lit(None).cast("string").alias("txt"),
            (F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias("miss"),
        )
        for c in numeric
    ] + [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(None).cast("double").alias("num"),
            F.col(c).cast("string").alias("txt"),
            F.col(c).isNull().alias("miss"),
        )
        for c in text
    ]
    long = df.select(F.inline(F.array(*parts)))
    finite = F.when(F.abs(F.col("num")) != float("inf"), F.col("num"))
    moments = long.groupBy("column").agg(
        F.avg(finite).alias("mean"),
        F.stddev_pop(finite).alias("sd"),
        F.min(finite).alias("min"),
        F.max(finite).alias("max"),
        F.count_if("miss").cast("long").alias("n_missing"),
    )
    distinct = (
        long.where(~F.col("miss")).groupBy("column", "num", "txt").agg(F.lit(1).alias("_one"))
        .groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    )
    out = moments.join(distinct, "column", "left").select(
        "column", "mean", "sd", "min", "max", "n_missing",
        F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"),
    )
    return out


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram over finite values; empty bins kept, last bin closed.

    Edges are ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``;
    a value goes to the bin whose edges bracket it.  A constant column widens
    the range to ``[v - 0.5, v + 0.5]``.
    """
    spark = df.sparkSession
    x = clean(column)
    vals = df.select(F.when(F.abs(x) != float("inf"), x).alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("_mn"), F.max("x").alias("_mx")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    return binned_counts(vals, "x", rng, bins, spark)


def bin_edge(lo, hi, i, bins: int):
    """Edge ``i`` of ``bins`` equal-width bins on [lo, hi]; the last edge is ``hi``."""
    return F.when(i >= bins, hi).otherwise(lo + i * ((hi - lo) / F.lit(float(bins))))


def bin_index(x, lo, hi, bins: int):
    """Bin of ``x`` on [lo, hi] in ``bins`` bins, corrected against the edges."""
    raw = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * bins).cast("int"), F.lit(0)), F.lit(bins - 1))
    down = F.when(x < bin_edge(lo, hi, raw, bins), raw - 1).otherwise(raw)
    up = F.when((down < bins - 1) & (x >= bin_edge(lo, hi, down + 1, bins)), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.lit(bins - 1))


def binned_counts(vals: DataFrame, x: str, rng: DataFrame, bins: int, spark) -> DataFrame:
    """Counts per bin of ``vals[x]`` given a one-row ``rng(_lo, _hi)``, empty bins kept."""
    rng1 = rng.withColumn("_j", F.lit(1))
    tagged = vals.withColumn("_j", F.lit(1)).join(F.broadcast(rng1), "_j")
    counts = tagged.groupBy(bin_index(F.col(x), F.col("_lo"), F.col("_hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(1).alias("_j")).join(
        F.broadcast(rng1), "_j"
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin"), bins).alias("lo"),
            bin_edge(F.col("_lo"), F.col("_hi"), F.col("bin") + 1, bins).alias("hi"),
            F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        )
    )


def feature_profile_approx(df: DataFrame, numeric: list[str], text: list[str], rsd: float = 0.05) -> DataFrame:
    """HyperLogLog cardinality and approximate quartiles per column, exact missing counts."""
    parts = [
        F.struct(
            F.lit(c).alias("column"),
            clean(c).alias("num"),
            F.lit(None).cast("string").alias("txt"),
            (F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias("miss"),
        )
        for c in numeric
    ] + [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(None).cast("double").alias("num"),
            F.col(c).cast("string").alias("txt"),
            F.col(c).isNull().alias("miss"),
        )
        for c in text
    ]
    long = df.select(F.inline(F.array(*parts)))
    key = F.when(~F.col("miss"), F.coalesce(F.col("num").cast("string"), F.col("txt")))
    out = long.groupBy("column").agg(
        F.count_if("miss").cast("long").alias("n_missing"),
        F.approx_count_distinct(key, rsd / 2).cast("long").alias("approx_distinct"),
        F.percentile_approx("num", [0.25, 0.5, 0.75], 10000).alias("_q"),
    )
    return out.select(
        "column", "n_missing", "approx_distinct",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )
