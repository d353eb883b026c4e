"""Jobs that once left rows, channels or scores out cover all of them."""

from __future__ import annotations

import pytest

from glasswing.operators import images as image_ops
from glasswing.operators import prepare
from glasswing.plans import images


def test_every_channel_is_described(spark):
    pixels = [float(i) for i in range(5 * 2 * 3)]
    chw = spark.createDataFrame([(pixels, 5, 2, 3)], "pixels array<float>, channels int, height int, width int")
    rows = image_ops.channel_stats(chw).orderBy("channel").collect()
    assert [(r.channel, r.n, r["min"], r["max"]) for r in rows] == [(c, 6, 6.0 * c, 6.0 * c + 5) for c in range(5)]


def test_every_image_is_augmented(spark, odd):
    assert images.augment_images(spark, odd).select("image_id").distinct().count() == images.chw(spark, odd).select("image_id").distinct().count()


def test_target_inference(spark):
    rows = [(i, float(i * 7 % 11), i % 3, 5.0 * (i % 9)) for i in range(60)]
    chosen = lambda df, **k: prepare.infer_target(df, **k).where("chosen").first()
    sale = spark.createDataFrame(rows, "sale_id long, area double, floors int, sale_price double")
    assert (chosen(sale).column, chosen(sale).confidence) == ("sale_price", "HIGH")
    assert chosen(sale, explicit="floors").column == "floors"
    assert chosen(sale.selectExpr("sale_id", "sale_id + 1 as buyer_id")).confidence == "LOW"
    with pytest.raises(ValueError):
        prepare.infer_target(sale, explicit="missing")
