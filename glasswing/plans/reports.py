"""End-to-end diagnosis reports: each writes its steps' results as named tables
under one folder and returns an index ``step, table, rows, path``.

``steps`` selects a subset of the step names, as a report often runs only the
checks a user asks for.  Every step is an independent job over the input
tables, so they could also run concurrently from separate threads.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators import linear as L
from glasswing.operators import trees as TR
from glasswing.plans import housing, images, knn, models, scorecards, scores, tensors, text, training, vectors
from glasswing.session import brief_shuffles, scratch_path, stored

Step = tuple[str, str, Callable[[SparkSession, str], DataFrame]]

TABULAR: list[Step] = [
    ("infer", "target_inference", housing.target_inference),
    ("infer", "task_inference", housing.task_inference),
    ("infer", "categorical_detection", housing.categorical_detection),
    ("health", "health_scorecard", scorecards.tabular_health_scorecard),
    ("health", "feature_profile", housing.feature_profile),
    ("prepare", "standardized", housing.standardize),
    ("neighbours", "knn_k_sweep", knn.knn_k_sweep),
]

IMAGE: list[Step] = [
    ("health", "health_scorecard", scorecards.image_health_scorecard),
    ("health", "image_shapes", images.image_shapes),
    ("health", "channel_stats", images.channel_stats),
    ("evaluate", "accuracy_summary", scores.accuracy_summary),
    ("evaluate", "class_report", scores.class_report),
    ("evaluate", "calibration_bins", scores.calibration_bins),
    ("evaluate", "fit_regime", scores.fit_regime),
    ("history", "training_curves", training.training_curves),
    ("history", "training_events", training.training_events),
    ("history", "best_epoch", training.best_epoch),
    ("tensors", "activation_health", tensors.activation_health),
    ("tensors", "feature_map_stats", tensors.feature_map_stats),
    ("tensors", "filter_health", tensors.filter_health),
    ("tensors", "gradient_flow", tensors.gradient_flow),
    ("tensors", "pixel_saliency", tensors.pixel_saliency),
]

TEXT: list[Step] = [
    ("health", "health_scorecard", scorecards.text_health_scorecard),
    ("vocabulary", "token_frequencies", text.token_frequencies),
    ("vocabulary", "vocab_coverage", text.vocab_coverage),
    ("vocabulary", "zipf_slope", text.zipf_slope),
    ("embeddings", "embedding_stats", vectors.embedding_stats),
    ("embeddings", "vector_diversity", vectors.vector_diversity),
    ("evaluate", "accuracy_summary", scores.accuracy_summary),
    ("evaluate", "hard_examples", scores.hard_examples),
    ("history", "training_curves", training.training_curves),
    ("history", "best_epoch", training.best_epoch),
    ("tensors", "hidden_magnitudes", tensors.hidden_magnitudes),
    ("tensors", "attention_heads", tensors.attention_heads),
    ("tensors", "token_attribution", tensors.token_attribution),
    ("tensors", "gradient_health", tensors.gradient_health),
]


def run_report(spark: SparkSession, root: str, steps: list[Step], name: str, out: str | None = None,
               only: set[str] | None = None, about: dict[str, set[str]] | None = None) -> DataFrame:
    """Writes every step's result as a table, and lists the tables.

    ``about`` names the model and the runs that the report is on (logged tensors bear the model's
    name as their run): of tables that have such a column, only their rows are kept.
    """
    base = out or scratch_path(spark, name)
    index = []
    for step, table, job in steps:
        if only and step not in only and table not in only:
            continue
        path = os.path.join(base, table)
        with brief_shuffles(spark):
            result = job(spark, root)
            for column, names in (about or {}).items():
                if column in result.columns:
                    result = result.where(F.col(column).isin(*names))
            index.append((step, table, stored(result, table, path).count(), path))
    return spark.createDataFrame(index, "step string, table string, rows bigint, path string")


def fitted(model: str, folder: str) -> list[Step]:
    """Steps that fit one model of the house value and then explain, evaluate and validate that model."""
    saved = os.path.join(folder, "saved_model")
    if model not in ("linear", "forest"):
        raise ValueError(f"no such model: {model}")

    def weights(spark: SparkSession) -> DataFrame:
        return spark.read.parquet(saved).select(F.lit(model).alias("model_id"), F.lit(1).alias("class_index"), "feature", "weight")

    def nodes(spark: SparkSession) -> dict[str, TR.Ensemble]:
        return TR.load_ensembles(spark.read.parquet(f"{saved}/nodes"))

    def fit(spark: SparkSession, root: str) -> DataFrame:
        return models.fit_linear(spark, root, saved) if model == "linear" else models.fit_trees(spark, root, out=saved)

    def explain(spark: SparkSession, root: str) -> DataFrame:
        if model == "linear":
            return L.impact(housing.train_rows(spark, root), weights(spark))
        return TR.feature_gains(TR.split_gains(housing.train_rows(spark, root), nodes(spark), housing.TARGET, set()))

    def evaluate(spark: SparkSession, root: str) -> DataFrame:
        rows = models.complete(spark, root)
        if model == "linear":
            own = {r["feature"]: r["weight"] for r in weights(spark).collect()}
            scored = rows.select(housing.KEY, L.raw_score(own).alias("prediction"))
        else:
            scored = TR.predict(rows, nodes(spark), housing.KEY)
        off = F.col(housing.TARGET) - F.col("prediction")
        split = F.when(housing.is_test(), "test").otherwise("train").alias("split")
        return rows.join(scored.select(housing.KEY, "prediction"), housing.KEY).groupBy(split).agg(
            F.count("*").alias("n"), F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae"),
            (1 - F.avg(off * off) / F.var_pop(housing.TARGET)).alias("r2"))

    return [
        ("fit", "model", fit), ("explain", "importance", explain), ("evaluate", "scores", evaluate),
        ("validate", "model_validation", lambda spark, root: models.model_validation(spark, root, model)),
    ]


def tabular_report(spark: SparkSession, root: str, out: str | None = None, steps: set[str] | None = None,
                   model: str = "linear") -> DataFrame:
    """Health of the training table, and one model (linear or forest) fitted to it and examined throughout."""
    out = out or scratch_path(spark, "tabular_report")
    return run_report(spark, root, [*TABULAR, *fitted(model, out)], "tabular_report", out, steps)


def image_report(spark: SparkSession, root: str, out: str | None = None, steps: set[str] | None = None,
                 model: str = "img-cnn-main", run: str = "r000-0000") -> DataFrame:
    """Health of the image collection, and the scores, history and tensors of one image model and its training run."""
    return run_report(spark, root, IMAGE, "image_report", out, steps, {"model_id": {model}, "run_id": {model, run}})


def text_report(spark: SparkSession, root: str, out: str | None = None, steps: set[str] | None = None,
                model: str = "txt-lstm-a", run: str = "r000-0000") -> DataFrame:
    """Health of the review corpus, and the scores, history and tensors of one text model and its training run."""
    return run_report(spark, root, TEXT, "text_report", out, steps, {"model_id": {model}, "run_id": {model, run}})
