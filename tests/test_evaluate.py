"""Probabilities and class reports against counts by hand, on made-up outputs of models."""

from __future__ import annotations

import math

import pytest

from glasswing.operators import evaluate as E

SCHEMA = "model_id string, split string, task string, label double, logits array<double>"


def outputs(spark, *rows):
    """Rows of (model, split, true class, class with the largest score) of three classes."""
    scores = lambda top: [2.0 if c == top else 0.5 for c in range(3)]
    return spark.createDataFrame([(m, s, "classification", float(true), scores(top)) for m, s, true, top in rows], SCHEMA)


def test_class_report(spark):
    found = E.class_report(E.classified(outputs(spark, ("a", "test", 0, 0), ("a", "test", 0, 0), ("a", "test", 0, 1), ("a", "test", 2, 1), ("b", "test", 1, 1))))
    report = {(r["model_id"], r["class"]): (r["precision"], r["recall"], r["f1"], r["support"]) for r in found.collect()}
    assert found.columns == ["model_id", "split", "class", "precision", "recall", "f1", "support"]
    assert report == {
        ("a", "0"): (1.0, pytest.approx(2 / 3), pytest.approx(0.8), 3), ("a", "1"): (0.0, 0.0, 0.0, 0), ("a", "2"): (0.0, 0.0, 0.0, 1),
        ("a", "macro"): (pytest.approx(1 / 3), pytest.approx(2 / 9), pytest.approx(0.8 / 3), 4),
        ("a", "weighted"): (pytest.approx(0.75), pytest.approx(0.5), pytest.approx(0.6), 4),
        **{("b", c): (1.0, 1.0, 1.0, 1) for c in ("1", "macro", "weighted")},
    }


def test_class_report_of_no_rows(spark):
    assert E.class_report(E.classified(outputs(spark).where("false"))).count() == 0


def test_outputs_without_a_model_count_in_no_class(spark):
    found = E.per_class_metrics(E.classified(outputs(spark, (None, "test", 0, 0), (None, "test", 1, 0), ("a", None, 1, 1))))
    assert sorted((r["c"], r["precision"], r["recall"], r["f1"], r["support"]) for r in found.collect()) == [(0, 0.0, 0.0, 0.0, 0), (1, 0.0, 0.0, 0.0, 0), (1, 0.0, 0.0, 0.0, 0)]


def test_a_class_report_reads_its_rows_once(spark, tmp_path):
    outputs(spark, ("a", "test", 0, 0)).write.parquet(str(tmp_path / "outputs"))
    report = E.class_report(E.classified(spark.read.parquet(str(tmp_path / "outputs"))))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_probabilities_of_odd_scores(spark):
    scores = {0: [1.0, 3.0, 3.0], 1: [0.0], 2: [], 3: None, 4: [1.0, None], 5: [math.nan, 1.0], 6: [1000.0, 0.0]}
    rows = spark.createDataFrame([*scores.items()], "id int, logits array<double>")
    found = {r["id"]: (r["probs"], r["predicted"]) for r in E.with_probabilities(rows).collect()}
    e = math.exp(-2.0)
    assert found == {0: ([e / (e + 1 + 1), 1 / (e + 1 + 1), 1 / (e + 1 + 1)], 1), 1: ([0.5, 0.5], 0), 6: ([1.0, 0.0], 0), **{i: (None, None) for i in (2, 3, 4, 5)}}
    labelled = rows.selectExpr("*", "'classification' AS task", "CAST(id AS DOUBLE) AS label")
    assert {r["id"] for r in E.classified(labelled).collect()} == {0, 1, 6}


def test_probabilities_take_each_sum_once(spark):
    """Inside a lambda, the largest score or the total would be computed for every entry."""
    rows = spark.createDataFrame([([1.0, 2.0],)], "logits array<double>")
    plan = rows.select(E.probabilities("logits"))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_max(" in plan and "- array_max(" not in plan and "/ aggregate(" not in plan
