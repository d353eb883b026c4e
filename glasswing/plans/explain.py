"""Model-agnostic and kernel explanations on the housing table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators import kernels as KN
from glasswing.operators import leastsq as LS
from glasswing.operators import linear as L
from glasswing.operators import permutation as PI
from glasswing.operators import prepare
from glasswing.operators import trees as TR
from glasswing.plans import housing as H
from glasswing.plans import linear as LP
from glasswing.plans import trees as TP


def _regressors(spark: SparkSession, root: str):
    """Prediction function over every exported regression model (linear and trees)."""
    linear = {m: v for m, v in LP.models(spark, root).items() if v.link == "identity"}
    ensembles = TP.models(spark, root)

    def predict(frame: DataFrame, keep: list[str]) -> DataFrame:
        parts = []
        if linear:
            # One reading of the frame serves all linear models.
            scores = [F.struct(F.lit(m).alias("model_id"), L.raw_score(model.classes[min(model.classes)], model.features).alias("prediction"))
                      for m, model in linear.items()]
            parts.append(frame.select(*keep, F.inline(F.array(*scores))))
        if ensembles:
            parts.append(TR.predict(frame, ensembles, keep))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return predict


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """R^2 drop of every exported regression model on the test rows when one
    feature is shuffled, as mean and spread over ``repeats``."""
    test = LS.complete_rows(H.load(spark, root).where(H.is_test()), H.FEATURES, H.TARGET)
    return PI.permutation_importance(test, H.KEY, H.FEATURES, H.TARGET, _regressors(spark, root), repeats, seed)


def kernel_contributions(spark: SparkSession, root: str, n_support: int = 64, ridge: float = 1.0,
                         seed: int = 42, top: int = 5, support: DataFrame | None = None,
                         intercept: float = 0.0) -> DataFrame:
    """Explain an RBF kernel model of the standardised housing features.

    ``support`` holds a trained model: ``sv_id``, ``x`` (standardised features)
    and ``dual`` of each support vector, with the model's ``intercept``.  Without
    it, a kernel ridge regression is fitted on all training rows; its support
    vectors are a seeded sample of ``n_support`` of them.  Every row is then
    scored and its five largest support contributions listed.
    """
    z = prepare.standardize(H.load(spark, root), H.FEATURES, ~H.is_test(), [H.KEY, H.TARGET])
    z = LS.complete_rows(z, H.FEATURES, H.TARGET).select(
        H.KEY, F.col(H.TARGET).cast("double").alias("y"), F.array(*H.FEATURES).alias("x"))
    gamma = 1.0 / len(H.FEATURES)
    if support is None:
        train = z.where(~H.is_test())
        sample = prepare.sample_n(train, H.KEY, n_support, seed).collect()
        intercept, duals = KN.fit(train, "x", "y", np.array([r["x"] for r in sample]), ridge, gamma)
        vectors = [(int(r[H.KEY]), list(map(float, r["x"])), float(d)) for r, d in zip(sample, duals)]
    else:
        vectors = [(int(r["sv_id"]), list(map(float, r["x"])), float(r["dual"])) for r in support.collect()]
    return KN.contributions(z, H.KEY, "x", vectors, intercept, "rbf", gamma, top=top)
