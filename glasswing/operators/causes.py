"""Likely causes of a model's fit, argued from quantities that can be measured.

Each cause compares a quantity of the model with what chance, or the amount of data, allows:

* is the gap between the scores larger than their sampling error?
* how many training rows stand behind each free parameter?
* how far can boosting move in all its rounds together (rounds times rate)?
* does the training score leave anything unexplained?

Callers may describe their models in a table of settings, one row per ``model_id`` with any of
``parameters`` (free numbers: weights, or leaves of all trees), ``depth``, ``n_trees``, ``rate``,
``dropout`` and ``penalty``.  A cause stays silent where a setting that it needs is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETTINGS = ("parameters", "depth", "n_trees", "rate", "dropout", "penalty")
# Standard errors that a gap must exceed to mean anything.
ERRORS = 2.0
# Rows that a parameter needs to be told from noise.
ROWS_PER_PARAMETER = 5.0
# The residual left after boosting shrinks like exp(-rounds * rate): at 1 over a third remains, at 6 a four-hundredth.
SHORT_WAY, LONG_WAY = 1.0, 6.0


def sampling_error(score: Column, rows: Column) -> Column:
    """Standard error of an accuracy or of an R^2 measured on so many rows."""
    accuracy = F.sqrt(score * (1 - score) / rows)
    fit = 2 * F.sqrt(F.greatest(score, F.lit(0.0))) * (1 - score) / F.sqrt(rows)
    return F.when(F.col("metric") == "accuracy", accuracy).otherwise(fit)


def causes() -> dict[str, list[tuple[str, Column, Column, str]]]:
    """Per kind of fit: cause, evidence, when it counts, and advice."""
    s = {name: F.col(name) for name in SETTINGS}
    noise = F.abs(F.col("gap")) / F.sqrt(sampling_error(F.col("train"), F.col("train_rows")) ** 2 + sampling_error(F.col("test"), F.col("test_rows")) ** 2)
    support, way = F.col("train_rows") / s["parameters"], s["n_trees"] * s["rate"]
    chance = ("chance", noise, noise < ERRORS, "the gap lies within the scores' sampling error: test on more rows before changing the model")
    return {
        "over": [
            chance,
            ("capacity", support, support < ROWS_PER_PARAMETER, "too few training rows stand behind each parameter: use a smaller model or more rows"),
            ("memorised", 1 - F.col("train"), F.col("train") > 0.999, "the training rows are reproduced almost exactly: stop training earlier or constrain the model"),
            ("long_boosting", way, way > LONG_WAY, "later rounds fit what is left of the noise: stop at the best validation round"),
            ("unconstrained", F.least(s["dropout"], s["penalty"]), F.greatest(s["dropout"], s["penalty"]) == 0, "nothing holds the weights back: add a penalty or dropout"),
        ],
        "under": [
            ("short_boosting", way, way < SHORT_WAY, "the rounds end before the target is reached: add rounds or raise the rate"),
            ("shallow", s["depth"], s["depth"] < 2, "single splits cannot combine features: allow deeper trees"),
            ("constrained", s["dropout"], s["dropout"] > 0.5, "most of the signal is dropped in training: lower the dropout"),
        ],
        "suspicious": [chance],
    }


# What is left to suspect where no measured cause applies.
OTHERWISE = {
    "over": ("sample", "the gap shrinks with the root of the rows: four times as many would about halve it"),
    "under": ("features", "neither settings nor rows explain the low scores: look for features that tell more about the target"),
    "suspicious": ("split", "test rows are easier than training rows: check how they were split, and for rows in both"),
}
KINDS = {"over": ("overfit", "mild"), "under": ("underfit",), "suspicious": ("suspicious",)}


def fit_causes(regimes: DataFrame, counts: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """``model_id, regime, gap, cause, evidence, advice``: every cause that the measurements support.

    ``regimes`` has ``metric, train, test, gap`` and ``regime`` per model, ``counts`` its ``train_rows`` and ``test_rows``.
    A model that doesn't fit well has at least one row, a healthy one has none.
    """
    if settings is None:
        settings = regimes.sparkSession.createDataFrame([], "model_id string")
    known = [F.col(c).cast("double").alias(c) if c in settings.columns else F.lit(None).cast("double").alias(c) for c in SETTINGS]
    df = regimes.join(counts, "model_id", "left").join(settings.select("model_id", *known), "model_id", "left")
    found = F.array().cast("array<struct<cause:string,evidence:double,advice:string>>")
    entry = lambda cause, evidence, advice: F.struct(F.lit(cause).alias("cause"), evidence.cast("double").alias("evidence"), F.lit(advice).alias("advice"))
    for kind, rules in causes().items():
        supported = F.filter(F.array(*[F.when(counts_, entry(cause, evidence, advice)) for cause, evidence, counts_, advice in rules]), lambda e: e.isNotNull())
        fallback = F.array(entry(OTHERWISE[kind][0], F.col("gap"), OTHERWISE[kind][1]))
        found = F.when(F.col("regime").isin(*KINDS[kind]), F.when(F.size(supported) > 0, supported).otherwise(fallback)).otherwise(found)
    return df.select("model_id", "regime", "gap", F.inline(found))
