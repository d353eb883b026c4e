"""Causes of poor fits follow from measurements and from settings that the caller supplies."""

from __future__ import annotations

from glasswing.operators.causes import fit_causes
from glasswing.plans import scores


def explained(spark, regime, train, test, rows=(10_000, 10_000), **settings):
    """Causes of one made-up model."""
    fit = spark.createDataFrame([("m", "accuracy", train, test, train - test, regime)], "model_id string, metric string, train double, test double, gap double, regime string")
    counts = spark.createDataFrame([("m", *rows)], "model_id string, train_rows long, test_rows long")
    known = spark.createDataFrame([("m", *map(float, settings.values()))], "model_id string" + "".join(f", {s} double" for s in settings)) if settings else None
    return {r["cause"]: r["evidence"] for r in fit_causes(fit, counts, known).collect()}


def test_each_cause_needs_its_measurement(spark):
    assert explained(spark, "healthy", 0.9, 0.9) == {}
    assert set(explained(spark, "overfit", 0.9, 0.7)) == {"sample"}
    assert set(explained(spark, "mild", 0.8, 0.7, rows=(10_000, 30))) == {"chance"}
    assert explained(spark, "overfit", 0.9, 0.7, parameters=4000) == {"capacity": 2.5}
    assert set(explained(spark, "overfit", 1.0, 0.7, n_trees=500, rate=0.1, dropout=0, penalty=0)) == {"memorised", "long_boosting", "unconstrained"}
    assert set(explained(spark, "underfit", 0.5, 0.5)) == {"features"}
    assert set(explained(spark, "underfit", 0.5, 0.5, n_trees=5, rate=0.1, depth=1)) == {"short_boosting", "shallow"}
    assert set(explained(spark, "suspicious", 0.7, 0.9)) == {"split"}


def test_every_poor_fit_is_explained(spark, sf):
    regimes = {r.model_id: r.regime for r in scores.fit_regime(spark, sf).collect()}
    causes = scores.fit_causes(spark, sf).collect()
    assert {r.model_id for r in causes} == {m for m, regime in regimes.items() if regime != "healthy"}
    poor = [m for m, regime in regimes.items() if regime in ("overfit", "mild")]
    settings = spark.createDataFrame([(m, 0.0, 0.0) for m in poor], "model_id string, dropout double, penalty double")
    fired = {r.model_id for r in scores.fit_causes(spark, sf, settings).where("cause = 'unconstrained'").collect()}
    assert poor and fired == set(poor)
