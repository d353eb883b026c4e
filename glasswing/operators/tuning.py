"""Summaries of hyper-parameter search logs of many studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.operators.ranking import count_below, rank_desc, running_max


def completed(trials: DataFrame) -> DataFrame:
    return trials.where((F.col("state") == "COMPLETE") & F.col("score").isNotNull() & ~F.isnan("score"))


def trial_summary(trials: DataFrame, top: int = 5) -> DataFrame:
    """Running best, strict new-best flag, rank and study statistics per trial.

    Ranks and running maxima use bucketed windows (``glasswing.operators.ranking``)
    so that a study holding a large share of all trials is spread over tasks.
    """
    t = completed(trials).select("study_id", "trial", "score")
    stats = t.groupBy("study_id").agg(
        F.avg("score").alias("study_mean"), F.stddev_pop("score").alias("study_sd"),
        F.min("score").alias("study_min"), F.max("score").alias("study_max"),
    )
    ranked = rank_desc(t, ["study_id"], "score", "trial")
    run = running_max(ranked, ["study_id"], "trial", "score")
    return run.join(stats, "study_id").select(
        "study_id", "trial", "score", "best_so_far",
        (F.col("prev_best").isNull() | (F.col("score") > F.col("prev_best"))).alias("is_new_best"),
        "rank", (F.col("rank") <= top).alias("in_top5"),
        "study_mean", "study_sd", "study_min", "study_max",
    )


def param_importance(trials: DataFrame, n_bins: int = 4) -> DataFrame:
    """Share of score variance explained by each parameter (correlation ratio).

    Numeric parameters with more than ``n_bins`` distinct values are cut into
    ``n_bins`` groups by rank; others group by their text value.  Ranks come
    from running counts over the distinct values of a (study, parameter), so
    no window ever holds the trials of a whole study.
    """
    t = completed(trials).select("study_id", "trial", "score", F.explode("params").alias("param", "value"))
    t = t.withColumn("num", F.col("value").try_cast("double"))
    key = ["study_id", "param"]
    stats = t.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("score").alias("mean"),
        F.bool_and(F.col("num").isNotNull()).alias("all_num"),
        F.count_distinct("value").alias("n_values"),
    )
    numeric_keys = stats.where(F.col("all_num") & (F.col("n_values") > n_bins)).select(*key, "n_trials")
    numeric = t.join(numeric_keys, key, "inner")
    # Rank with ties sharing the lowest position = trials with a strictly smaller value.
    per_value = count_below(numeric, key, "num").select(
        *key, "num", F.floor(F.col("below") * n_bins / F.col("n_trials")).cast("string").alias("grp")
    ).dropDuplicates(key + ["num"])
    grouped = t.join(per_value, key + ["num"], "left").withColumn("grp", F.coalesce("grp", "value"))
    j = grouped.join(stats.select(*key, "mean", "n_trials"), key)
    groups = j.groupBy(*key, "grp").agg(
        F.count(F.lit(1)).alias("n_g"), F.avg("score").alias("mean_g"), F.first("mean").alias("mean"),
        F.sum(F.pow(F.col("score") - F.col("mean"), 2)).alias("_ss"),
    )
    eta_parts = groups.groupBy(*key).agg(
        F.sum(F.col("n_g") * F.pow(F.col("mean_g") - F.col("mean"), 2)).alias("_between"),
        F.sum("_ss").alias("_total"),
    )
    eta = eta_parts.join(stats.select(*key, "n_trials"), key).where(F.col("n_trials") >= 2).select(
        *key, "n_trials", F.when(F.col("_total") > 0, F.col("_between") / F.col("_total")).otherwise(0.0).alias("eta")
    )
    total = F.sum("eta").over(Window.partitionBy("study_id"))
    return eta.withColumn("share", F.when(total > 0, F.col("eta") / total))
