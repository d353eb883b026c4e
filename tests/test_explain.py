"""Permutation importance scores each variant of the rows once."""

from __future__ import annotations

from pyspark.sql import functions as F

from glasswing.operators.permutation import permutation_importance


def test_every_variant_is_scored_once(spark):
    """Made-up rows whose target is one of two features."""
    rows = spark.createDataFrame([(i, float(i % 17), float(i % 5), float(i % 17)) for i in range(200)], "id long, a double, b double, y double")
    scored = spark.sparkContext.accumulator(0)

    def predict(frame, keep):
        def run(batches):
            for batch in batches:
                scored.add(batch.num_rows)
                yield batch

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)
        return frame.mapInArrow(run, schema).select(*keep, F.lit("m").alias("model_id"), F.col("a").alias("prediction"))

    found = {r["feature"]: r["mean"] for r in permutation_importance(rows, "id", ["a", "b"], "y", predict, repeats=3).collect()}
    assert found["a"] > 0.5 and found["b"] == 0
    assert scored.value == 200 * (1 + 3 * 2)
