"""Explanations of linear models given as a ``weights`` table
(``model_id, class_index, feature, weight``; the bias is feature ``(intercept)``).

A weights table has the size of the models, so it is read on the driver and
turned into column expressions: per-row contributions, raw scores and
probabilities are then one projection over the data with no shuffle, and
dataset-level quantities (feature spreads, losses under perturbed weights)
are one aggregation whose expressions are all evaluated in the same scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasswing.functions.columns import clean, clean_sql, quote

INTERCEPT = "(intercept)"


@dataclass
class LinearModel:
    model_id: str
    classes: dict[int, dict[str, float]]  # class -> feature -> weight (intercept included)

    @property
    def features(self) -> list[str]:
        return sorted({f for w in self.classes.values() for f in w if f != INTERCEPT})

    @property
    def link(self) -> str:
        """'softmax' for several classes, 'sigmoid' for one classifier score,
        'identity' for a regression (id starting with 'reg-')."""
        if len(self.classes) > 1:
            return "softmax"
        return "identity" if self.model_id.startswith("reg-") else "sigmoid"


def load_linear(weights: DataFrame) -> dict[str, LinearModel]:
    out: dict[str, LinearModel] = {}
    for r in weights.dropDuplicates(["model_id", "class_index", "feature"]).collect():
        m = out.setdefault(r["model_id"], LinearModel(r["model_id"], {}))
        m.classes.setdefault(int(r["class_index"]), {})[r["feature"]] = float(r["weight"])
    return dict(sorted(out.items()))


def raw_sql(w: dict[str, float], features: list[str]) -> str:
    """SQL text of intercept + sum w * x (NULL when a used value is NULL or NaN)."""
    terms = [repr(float(w.get(INTERCEPT, 0.0)))]
    terms += [f"{float(w.get(f, 0.0))!r} * {clean_sql(f)}" for f in features]
    return "(" + " + ".join(terms) + ")"


def raw_score(w: dict[str, float], features: list[str] | None = None) -> Column:
    """intercept + sum w * x; NULL when any used value is NULL or NaN."""
    features = features or sorted(f for f in w if f != INTERCEPT)
    return F.expr(raw_sql(w, features))


def _prob_sql(model: LinearModel, raws: dict[int, str]) -> dict[int, str]:
    if model.link == "identity":
        return {c: "CAST(NULL AS DOUBLE)" for c in raws}
    if model.link == "sigmoid":
        return {c: f"(1 / (1 + exp(-{r})))" for c, r in raws.items()}
    m = "greatest(" + ", ".join(raws.values()) + ")"
    denom = "(" + " + ".join(f"exp({r} - {m})" for r in raws.values()) + ")"
    return {c: f"(exp({r} - {m}) / {denom})" for c, r in raws.items()}


def contributions(df: DataFrame, models: dict[str, LinearModel], key: str) -> DataFrame:
    """key, model_id, class_index, feature, contribution, raw, prob.

    Raw scores and probabilities are computed once per (model, class) in a
    first projection; the exploded rows then only reference those columns,
    which keeps each generated method small.  Expressions are generated as SQL
    text, so building the plan costs a few calls however many models there are.
    """
    feats = sorted({f for m in models.values() for f in m.features})
    first = [quote(key)] + [f"{clean_sql(f)} AS {quote(f)}" for f in feats]
    second = [quote(key)] + [quote(f) for f in feats]
    for i, model in enumerate(models.values()):
        raws = {c: f"_r{i}_{c}" for c in model.classes}
        first += [f"{raw_sql(w, model.features)} AS _r{i}_{c}" for c, w in model.classes.items()]
        probs = _prob_sql(model, raws)
        second += [f"_r{i}_{c}" for c in raws] + [f"{probs[c]} AS _p{i}_{c}" for c in raws]
    base = df.selectExpr(*first).selectExpr(*second)
    entries = []
    for i, (mid, model) in enumerate(models.items()):
        for c, w in model.classes.items():
            for f in model.features:
                entries.append(
                    f"named_struct('model_id', '{mid}', 'class_index', {int(c)}, 'feature', '{f}', "
                    f"'contribution', {float(w.get(f, 0.0))!r} * {quote(f)}, 'raw', _r{i}_{c}, 'prob', _p{i}_{c})"
                )
    return base.selectExpr(quote(key), f"inline(array({', '.join(entries)}))")


def standardized_contributions(df: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """As :func:`contributions`, for models whose weights apply to ``(value - mean) / sd``.

    ``weights`` has ``mean`` and ``sd`` beside each weight; an sd of 0 counts as 1.  A contribution is null where any
    number behind it is missing, and so are then the sums that need it.
    """
    known = lambda v: None if v is None or math.isnan(v) else float(v)
    models: dict[str, dict[int, dict[str, tuple]]] = {}
    for r in weights.dropDuplicates(["model_id", "class_index", "feature"]).collect():
        models.setdefault(r["model_id"], {}).setdefault(int(r["class_index"]), {})[r["feature"]] = tuple(known(r[c]) for c in ("weight", "mean", "sd"))

    def part(feature: str, weight: float | None, mean: float | None, sd: float | None) -> str:
        if None in (weight, mean, sd):
            return "CAST(NULL AS DOUBLE)"
        return f"({weight!r}D * ({clean_sql(feature)} - {mean!r}D) / {sd or 1.0!r}D)"

    raws, probs, entries = [], [], []
    for i, (name, classes) in enumerate(sorted(models.items())):
        for c, own in classes.items():
            start = own.get(INTERCEPT, (None,))[0]
            terms = ["CAST(NULL AS DOUBLE)" if start is None else f"{start!r}D", *(part(f, *own[f]) for f in sorted(own) if f != INTERCEPT)]
            raws.append(f"{' + '.join(terms)} AS _r{i}_{c}")
            entries += [f"named_struct('model_id', '{name}', 'class_index', {c}L, 'feature', '{f}', 'contribution', {part(f, *own[f])}, 'raw', _r{i}_{c}, 'prob', _p{i}_{c})" for f in sorted(own) if f != INTERCEPT]
        columns = {c: f"_r{i}_{c}" for c in classes}
        missing = " OR ".join(f"{r} IS NULL" for r in columns.values())
        model = LinearModel(name, {c: {} for c in classes})
        probs += [f"CASE WHEN NOT ({missing}) THEN {p} END AS _p{i}_{c}" for c, p in _prob_sql(model, columns).items()]
    return df.selectExpr("*", *raws).selectExpr("*", *probs).selectExpr(quote(key), f"inline(array({', '.join(entries)}))")


def impact(df: DataFrame, weights: DataFrame) -> DataFrame:
    """abs(weight) * population sd of the feature, with shares, signs and tiny weights."""
    w = weights.dropDuplicates(["model_id", "class_index", "feature"]).where(F.col("feature") != INTERCEPT)
    feats = [r["feature"] for r in w.select("feature").distinct().collect()]
    sds = df.agg(*[F.stddev_pop(clean(f)).alias(f) for f in feats]).select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").alias("sd")) for f in feats]))
    )
    # One row per feature: a schema-sized broadcast.
    j = w.join(F.broadcast(sds), "feature", "left")
    imp = F.abs("weight") * F.col("sd")
    j = j.withColumn("impact", imp)
    from pyspark.sql import Window

    total = F.sum("impact").over(Window.partitionBy("model_id", "class_index"))
    return j.select(
        "model_id", "class_index", "feature", "weight", "impact",
        F.when(total != 0, F.col("impact") / total).alias("share"),
        F.when(F.col("weight") > 0, "positive").when(F.col("weight") < 0, "negative").otherwise("zero").alias("direction"),
        (F.abs("weight") < 1e-6).alias("near_zero"),
    )


def loss_sensitivity(df: DataFrame, model: LinearModel, target: str, delta: float = 0.1) -> DataFrame:
    """MSE with each weight scaled by (1 - delta) and (1 + delta), all in one scan."""
    w = model.classes[min(model.classes)]
    feats = model.features
    complete = df.where(clean(target).isNotNull())
    for f in feats:
        complete = complete.where(clean(f).isNotNull())
    y = clean(target)
    pred = raw_score(w, feats)
    exprs = []
    for f in feats:
        part = F.lit(w.get(f, 0.0) * delta) * clean(f)
        exprs.append(F.avg(F.pow(y - (pred - part), 2)).alias(f"lo_{f}"))
        exprs.append(F.avg(F.pow(y - (pred + part), 2)).alias(f"hi_{f}"))
    agg = complete.agg(*exprs)
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"lo_{f}").alias("loss_lo"), F.col(f"hi_{f}").alias("loss_hi"))
        for f in feats
    ])))
    return long.withColumn("sensitivity", F.abs(F.col("loss_hi") - F.col("loss_lo")))


def svm_margins(df: DataFrame, model: LinearModel, key: str) -> DataFrame:
    """Signed score, side, inside-margin flag and margin width 2 / ||w||."""
    w = model.classes[max(model.classes)]
    score = raw_score(w, model.features)
    norm = math.sqrt(sum(v * v for f, v in w.items() if f != INTERCEPT))
    width = 2.0 / norm if norm > 0 else None
    return df.select(
        key, score.alias("score"),
        F.when(score >= 0, 1).when(score < 0, -1).alias("side"),
        (F.abs(score) <= 1).alias("in_margin"),
        F.lit(width).cast("double").alias("margin_width"),
    )
