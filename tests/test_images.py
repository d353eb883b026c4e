"""Image statistics against numpy."""

from __future__ import annotations

import numpy as np

from glasswing.operators.images import channel_stats, intensity_histogram, to_chw
from glasswing.plans.scorecards import image_health_scorecard


def test_histogram_counts_every_grey_value(spark):
    """Channels stored last are as good as channels first; the images are made up."""
    rng = np.random.default_rng(1)
    images = rng.random((30, 40, 40, 3)).astype(np.float32)
    rows = [(i, "train", "a", [40, 40, 3], x.ravel().tolist()) for i, x in enumerate(images)]
    df = spark.createDataFrame(rows, "image_id long, split string, class_name string, shape array<int>, pixels array<float>")
    plan = intensity_histogram(to_chw(df, {"a": 0}))
    got = plan.orderBy("bin").toPandas()
    n, edges = np.histogram(images.astype(float).mean(axis=3), bins=20)
    assert got.n.tolist() == n.tolist()
    assert np.allclose(got.lo, edges[:-1]) and np.allclose(got.hi, edges[1:])
    # Tasks count the pixels; no expression repeats the reordering of an image for each of them.
    assert "filter(" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_channel_stats_are_counted_in_tasks(spark):
    """Two sizes of made-up images, one with channels last."""
    rng = np.random.default_rng(2)
    last, first = rng.random((9, 5, 6, 3)).astype(np.float32), rng.random((8, 3, 7, 7)).astype(np.float32)
    rows = [(i, "train", "a", list(x.shape), x.ravel().tolist()) for i, x in enumerate([*last, *first])]
    df = spark.createDataFrame(rows, "image_id long, split string, class_name string, shape array<int>, pixels array<float>")
    plan = channel_stats(to_chw(df, {"a": 0}))
    got = plan.orderBy("channel").toPandas()
    for channel in range(3):
        x = np.concatenate([last[..., channel].ravel(), first[:, channel].ravel()]).astype(float)
        assert got.n[channel] == len(x) and np.allclose(got.loc[channel, ["mean", "sd", "min", "max"]].astype(float), [x.mean(), x.std(), x.min(), x.max()])
    assert "lambda" not in plan._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]


def test_the_scorecard_keeps_no_images_in_memory(spark, tmp_path):
    rows = [(i, "train", "a", [4, 4], [float(i + j) for j in range(16)]) for i in range(5)]  # made-up images
    df = spark.createDataFrame(rows, "image_id long, split string, class_name string, shape array<int>, pixels array<float>")
    df.write.parquet(str(tmp_path / "images.parquet"))
    before = spark._jsc.sc().getPersistentRDDs().size()
    assert image_health_scorecard(spark, str(tmp_path)).count()
    assert spark._jsc.sc().getPersistentRDDs().size() == before
