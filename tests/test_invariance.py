"""Seeded and ordered operations give the same answer however the input is split."""

from __future__ import annotations

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from glasswing.operators import prepare
from glasswing.plans import housing as H
from tests.compare import assert_same


def _both(spark, sf, fn):
    df = H.load(spark, sf)
    one = fn(df.coalesce(1)).toPandas()
    many = fn(df.repartition(13, F.rand(7))).toPandas()
    return one, many


def test_seeded_sample_is_partition_invariant(spark, sf):
    one, many = _both(spark, sf, lambda d: prepare.sample_n(d, H.KEY, 200, 42).select(H.KEY))
    assert sorted(one[H.KEY]) == sorted(many[H.KEY])
    assert len(one) == 200


def test_split_is_partition_invariant_and_near_its_share(spark, sf):
    one, many = _both(spark, sf, lambda d: prepare.seeded_split(d.select(H.KEY), H.KEY, 0.2, 42))
    assert_same(one, many)
    share = (one.split == "test").mean()
    assert abs(share - 0.2) <= 3 * (0.16 / len(one)) ** 0.5


def test_ordered_encoding_is_partition_invariant(spark, sf):
    one, many = _both(spark, sf, lambda d: prepare.ordered_target_encode(d, H.KEY, "ocean_proximity", H.TARGET, buckets=7))
    assert_same(one, many)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_ordered_encoding_does_not_depend_on_bucket_count(spark, sf, buckets):
    base = prepare.ordered_target_encode(H.load(spark, sf), H.KEY, "ocean_proximity", H.TARGET, buckets=64).toPandas()
    other = prepare.ordered_target_encode(H.load(spark, sf), H.KEY, "ocean_proximity", H.TARGET, buckets=buckets).toPandas()
    assert_same(other, base)


@pytest.mark.parametrize("job", ["missing_values", "standardize", "target_encoding", "zscore_outliers"])
def test_plans_have_no_row_at_a_time_python(spark, sf, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(H, job)(spark, sf).explain("formatted")
    assert "BatchEvalPython" not in buf.getvalue()
