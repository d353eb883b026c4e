"""Evaluation of logged model outputs: probabilities, per-row outcomes, metrics,
calibration and fit regimes.

Input is a table of outputs of any number of models
(``model_id, task, split, label, prediction, logits``).  Per-row work is pure
projection; metrics are one hash aggregation keyed by (model, split), so a
table of thousands of models costs the same scan as one model.  Per-model
results that must return to the rows (a mean loss) are joined back as a
table of one row per model and split, which adaptive execution broadcasts
when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasswing.functions.columns import argmax, log_sum_exp, ranked_entries, sigmoid

GROUP = ["model_id", "split"]


def usable(logits) -> "F.Column":
    """Whether there are scores and all of them are numbers."""
    z = F.col(logits) if isinstance(logits, str) else logits
    return z.isNotNull() & ~F.exists(z, lambda x: F.isnan(x) | x.isNull()) & (F.size(z) > 0)


def probabilities(logits) -> "F.Column":
    """Max-shifted softmax; one logit z gives [1 - s, s]; NULL on NaN or empty.

    Largest value and total are repeated as arrays: named inside a lambda, they would be computed for every entry.
    """
    z = F.col(logits) if isinstance(logits, str) else logits
    repeated = lambda value: F.array_repeat(value, F.size(z))
    e = F.zip_with(z, repeated(F.array_max(z)), lambda x, m: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    s = sigmoid(F.element_at(z, 1))
    return (
        F.when(~usable(z), F.lit(None))
        .when(F.size(z) == 1, F.array(F.lit(1.0) - s, s))
        .otherwise(F.zip_with(e, repeated(total), lambda x, t: x / t))
    )


def with_probabilities(df: DataFrame) -> DataFrame:
    """Adds ``probs`` and ``predicted`` (first index of the largest probability)."""
    return df.withColumn("probs", probabilities("logits")).withColumn("predicted", argmax("probs"))


def classified(df: DataFrame) -> DataFrame:
    """Classification rows with a label and usable logits, with probabilities.

    ``df`` must already hold one row per output (copies removed).
    """
    # A filter on the probabilities themselves would compute them twice.
    rows = df.where((F.col("task") == "classification") & F.col("label").isNotNull() & usable("logits"))
    return with_probabilities(rows).withColumn("label_i", F.col("label").cast("int"))


def logit_probabilities(df: DataFrame) -> DataFrame:
    rows = df.where((F.col("task") == "classification") & F.col("logits").isNotNull())
    return with_probabilities(rows).select("score_id", "model_id", "probs", "predicted")


def accuracy_summary(cls: DataFrame, k: int = 5) -> DataFrame:
    """n, classes, accuracy and top-k accuracy per model and split."""
    p_label = F.try_element_at("probs", F.col("label_i") + 1)
    ahead = F.size(
        F.filter(
            "probs",
            lambda p, j: (p > p_label) | ((p == p_label) & (j < F.col("label_i"))),
        )
    )
    in_top = F.coalesce((F.col("label_i") >= 0) & p_label.isNotNull() & (ahead < k), F.lit(False))
    agg = cls.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("probs")).cast("int").alias("n_classes"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(in_top.cast("double")).alias("_topk"),
    )
    return agg.select(
        *GROUP, "n", "n_classes", "accuracy",
        F.when(F.col("n_classes") >= k, F.col("_topk")).alias("top5_accuracy"),
    )


def cell_counts(cls: DataFrame) -> DataFrame:
    """model_id, split, label, predicted, n: the one aggregation over the rows.

    Everything the confusion matrix and the class report need (class sets,
    diagonal, supports, prediction totals) follows from this small table, so
    the scored rows are scanned and shuffled once.
    """
    return cls.groupBy(*GROUP, F.col("label_i").alias("label"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def _class_sets(counts: DataFrame) -> DataFrame:
    """model_id, split, c, tp, support, n_pred: every class that occurs as a label or a prediction.

    A cell of the counts gives one row for its label and one for its prediction, so the classes
    and their totals come from one aggregation.  Totals are 0 where the model or split is missing.
    """
    known = F.col("model_id").isNotNull() & F.col("split").isNotNull()
    n, none = F.when(known, F.col("n")).otherwise(0), F.lit(0).cast("long")
    right = F.when(F.col("label") == F.col("predicted"), n).otherwise(0)
    return counts.select(
        *GROUP, F.stack(F.lit(2), "label", right, n, none, "predicted", none, none, n).alias("c", "tp", "support", "n_pred"),
    ).groupBy(*GROUP, "c").agg(F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("n_pred").alias("n_pred"))


def confusion_matrix(cls: DataFrame) -> DataFrame:
    """Counts of (label, predicted) per model and split, zero cells included.

    The grid is the class set of each model and split crossed with itself, so
    it has (classes)^2 rows per model, the size of the answer itself.
    """
    counts = cell_counts(cls)
    sets = _class_sets(counts)
    grid = sets.select(*GROUP, F.col("c").alias("label")).join(
        sets.select(*GROUP, F.col("c").alias("predicted")), GROUP
    )
    return grid.join(counts, GROUP + ["label", "predicted"], "left").select(
        *GROUP, "label", "predicted", F.coalesce("n", F.lit(0).cast("long")).alias("n")
    )


def per_class_metrics(cls: DataFrame) -> DataFrame:
    """tp, fp, fn, precision, recall, f1 and support per model, split and class."""
    m = _class_sets(cell_counts(cls))
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    m = m.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return m.withColumn("f1", f1)


def class_report(cls: DataFrame) -> DataFrame:
    """precision, recall, f1 and support per model, split and class, and their macro and support-weighted means.

    Every row is a weighted mean of class metrics, a class being the mean of itself alone, so
    the metrics are needed once and not again for each kind of mean.
    """
    per = per_class_metrics(cls)
    one, support = F.lit(1.0), F.col("support").cast("double")
    parts = per.select(*GROUP, "precision", "recall", "f1", "support", F.stack(
        F.lit(3), F.col("c").cast("string"), one, F.lit("macro"), one, F.lit("weighted"), support,
    ).alias("class", "weight"))
    mean = lambda metric: (F.sum(F.col(metric) * F.col("weight")) / F.sum("weight")).alias(metric)
    return parts.groupBy(*GROUP, "class").agg(mean("precision"), mean("recall"), mean("f1"), F.sum("support").alias("support"))


def worst_classes(cls: DataFrame, n: int = 5, split: str = "test") -> DataFrame:
    per = per_class_metrics(cls.where(F.col("split") == split))
    w = Window.partitionBy("model_id").orderBy(F.col("f1").asc(), F.col("c").asc())
    ranked = per.select("model_id", F.row_number().over(w).cast("int").alias("rank"),
                        F.col("c").cast("int").alias("class"), "f1")
    return ranked.where(F.col("rank") <= n).withColumn(
        "flag", F.when(F.col("f1") < 0.5, "severe").when(F.col("f1") < 0.75, "warning").otherwise("ok")
    )


def calibration_bins(cls: DataFrame, bins: int = 10) -> DataFrame:
    conf = F.array_max("probs")
    b = F.least(F.floor(conf * bins).cast("int"), F.lit(bins - 1))
    agg = cls.groupBy(*GROUP, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(conf).alias("confidence"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    gap = F.abs(F.col("confidence") - F.col("accuracy"))
    return agg.select(
        *GROUP, "bin", "n", "confidence", "accuracy", gap.alias("gap"),
        F.when(gap < 0.1, "ok").when(gap < 0.2, "warning").otherwise("severe").alias("flag"),
    )


def regression_metrics(df: DataFrame) -> DataFrame:
    reg = df.where((F.col("task") == "regression") & F.col("label").isNotNull())
    err = F.col("label") - F.col("prediction")
    agg = reg.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_ssr"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *GROUP, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_ssr") / F.col("_sst")).alias("r2"),
    )


def split_scores(df: DataFrame, cls: DataFrame) -> DataFrame:
    """model_id, split, metric, score: accuracy for classifiers, R^2 for regressors."""
    acc = accuracy_summary(cls).select(*GROUP, F.lit("accuracy").alias("metric"), F.col("accuracy").alias("score"))
    r2 = regression_metrics(df).select(*GROUP, F.lit("r2").alias("metric"), F.col("r2").alias("score"))
    return acc.unionByName(r2)


def fit_regime(scores: DataFrame) -> DataFrame:
    """Regime per model from its train and test score (tabular rules for 'tab-' and
    'reg-' models, image/text rules for the rest)."""
    wide = scores.groupBy("model_id").agg(
        F.first("metric").alias("metric"),
        F.max(F.when(F.col("split") == "train", F.col("score"))).alias("train"),
        F.max(F.when(F.col("split") == "test", F.col("score"))).alias("test"),
        F.count_if(F.col("split") == "train").alias("_ntr"),
        F.count_if(F.col("split") == "test").alias("_nte"),
    ).where((F.col("_ntr") > 0) & (F.col("_nte") > 0))
    gap = F.col("train") - F.col("test")
    low = (F.col("train") < 0.6) & (F.col("test") < 0.6)
    tabular = F.col("model_id").startswith("tab-") | F.col("model_id").startswith("reg-")
    tab_rule = (
        F.when(low, "underfit").when(F.abs(gap) > 0.15, "overfit").when(F.abs(gap) > 0.05, "mild")
        .when(gap < -0.02, "suspicious").otherwise("healthy")
    )
    other_rule = F.when(gap > 0.15, "overfit").when(gap > 0.05, "mild").when(low, "underfit").otherwise("healthy")
    return wide.select(
        "model_id", "metric", "train", "test", gap.alias("gap"),
        F.when(tabular, tab_rule).otherwise(other_rule).alias("regime"),
    )


def model_leaderboard(regimes: DataFrame, bins: DataFrame) -> DataFrame:
    test_bins = bins.where(F.col("split") == "test").groupBy("model_id").agg(
        (F.sum(F.col("n") * F.col("gap")) / F.sum("n")).alias("ece")
    )
    joined = regimes.join(test_bins, "model_id", "left")
    w = Window.partitionBy("metric").orderBy(F.col("test").desc(), F.col("model_id").asc())
    return joined.select(
        "model_id", "metric", F.col("train").alias("train_score"), F.col("test").alias("test_score"), "regime",
        F.when(F.col("metric") == "accuracy", F.col("ece")).alias("ece"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def prediction_detail(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("label").isNotNull())
    is_cls = F.col("task") == "classification"
    resid = F.col("label") - F.col("prediction")
    return rows.select(
        "score_id", "model_id", "split",
        F.when(is_cls, F.col("prediction") == F.col("label")).alias("correct"),
        F.when(~is_cls, resid).alias("residual"),
        F.when(~is_cls, F.abs(resid)).alias("abs_error"),
        F.when(~is_cls & (F.col("label") != 0), 100 * F.abs(resid / F.col("label"))).alias("pct_error"),
    )


def top_classes(df: DataFrame, k: int = 5) -> DataFrame:
    rows = with_probabilities(df.where((F.col("task") == "classification") & F.col("logits").isNotNull()))
    rows = rows.where(F.col("probs").isNotNull())
    top = F.slice(ranked_entries("probs"), 1, k)
    ex = rows.select("score_id", "label", F.posexplode(top).alias("pos", "e"))
    cls = F.col("e.idx").cast("int")
    return ex.select(
        "score_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        cls.alias("class"),
        (-F.col("e.neg")).alias("prob"),
        F.when(F.col("label").isNotNull(), cls == F.col("label")).alias("is_true"),
    )


def confidence_margins(df: DataFrame) -> DataFrame:
    rows = with_probabilities(df.where((F.col("task") == "classification") & F.col("logits").isNotNull()))
    rows = rows.where(F.col("probs").isNotNull())
    srt = F.sort_array("probs", asc=False)
    margin = F.element_at(srt, 1) - F.coalesce(F.try_element_at(srt, F.lit(2)), F.lit(0.0))
    return rows.select(
        "score_id", "model_id", margin.alias("margin"),
        F.when(margin > 0.5, "HIGH").when(margin > 0.2, "MEDIUM").otherwise("LOW").alias("level"),
    )


def hard_examples(df: DataFrame, factor: float = 2.0) -> DataFrame:
    rows = df.where(F.col("label").isNotNull())
    is_cls = F.col("task") == "classification"
    z = F.col("logits")
    bad = z.isNull() | F.exists(z, lambda x: F.isnan(x) | x.isNull()) | (F.size(z) == 0)
    rows = rows.where(~is_cls | ~bad)
    two = F.when(F.size(z) == 1, F.array(F.lit(0.0), F.element_at(z, 1))).otherwise(z)
    ce = log_sum_exp(two) - F.try_element_at(two, F.col("label").cast("int") + 1)
    loss = F.when(is_cls, ce).otherwise(F.pow(F.col("label") - F.col("prediction"), 2))
    per_row = rows.select("score_id", *GROUP, loss.alias("loss"))
    means = per_row.groupBy(*GROUP).agg(F.avg("loss").alias("mean_loss"))
    return per_row.join(means, GROUP).select(
        "score_id", *GROUP, "loss", "mean_loss", (F.col("loss") > factor * F.col("mean_loss")).alias("is_hard")
    )


def split_good_bad(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with probabilities, quarantined rows with a reason)."""
    z = F.col("logits")
    is_cls = F.col("task") == "classification"
    reason = (
        F.when(F.col("label").isNull(), "null_label")
        .when(is_cls & z.isNull(), "null_logits")
        .when(is_cls & (F.size(z) == 0), "empty_logits")
        .when(is_cls & F.exists(z, lambda x: F.isnan(x) | x.isNull()), "nan_logit")
    )
    tagged = df.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        "score_id", "model_id", "task", "split", "sample_id", "label", "prediction",
        F.when(is_cls, probabilities("logits")).alias("probs"),
    ).withColumn("top_class", argmax("probs"))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
