"""Kernel regression and its explanation against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glasswing.operators import kernels as KN
from glasswing.operators import leastsq as LS
from glasswing.plans import explain
from glasswing.plans import housing as H


def test_fit_over_all_rows_is_the_exact_kernel_ridge(spark):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(40, 3)), rng.normal(5, 2, 40)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double").repartition(3)
    intercept, duals = KN.fit(df, "x", "y", x, 1.0, 0.5)
    k = KN.kernel_matrix(x, x, "rbf", 0.5, 3, 1.0)
    assert intercept == pytest.approx(y.mean())
    assert k @ duals == pytest.approx(k @ np.linalg.solve(k + np.eye(40), y - y.mean()), abs=1e-6)


def test_housing_model_learns_from_every_training_row(spark, sf):
    first = explain.kernel_contributions(spark, sf).where("rank = 1").select(F.avg(F.col("running") - F.col("contribution"))).first()[0]
    # Rows without a value in some feature take no part.
    train = LS.complete_rows(H.train_rows(spark, sf), H.FEATURES, H.TARGET)
    assert first == pytest.approx(train.agg(F.avg(H.TARGET)).first()[0])


def test_given_support_vectors_are_used(spark, sf):
    support = spark.createDataFrame([(7, [0.0] * 8, 2.0), (9, [1.0] * 8, 0.0)], "sv_id long, x array<double>, dual double")
    rows = explain.kernel_contributions(spark, sf, support=support, intercept=3.0).where("rank = 1").collect()
    assert rows and all(r.sv_id == 7 and 3 <= r.score <= 5 and r.running == pytest.approx(r.score) for r in rows)
