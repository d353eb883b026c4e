"""Nearest-neighbour jobs against a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from glasswing.operators import regions
from glasswing.operators.regions import learn_cuts, nearest, nearest_by_leaves, place, region_knn


def _scattered(spark, n=3000, dims=4):
    """Made-up vectors: one in three is a copy of another, and some coordinates are equal in many."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(n, dims))
    v[:, 0] = np.round(v[:, 0])
    v[::3] = v[1::3][: len(v[::3])]
    v[::50] = v[0]
    return v, spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, v array<double>")


@pytest.mark.parametrize("p", [1.0, 2.0, 3.0])
def test_regions_give_the_exact_neighbours(spark, p):
    v, df = _scattered(spark)
    got = region_knn(df.where("id % 5 = 0"), df, "id", "id", "v", 5, p, exclude_self=True, region_rows=100).toPandas()
    found = got.sort_values(["qid", "rank"]).groupby("qid").neighbor.apply(list)
    assert len(found) == 600
    for i, near in found.items():
        d = (np.abs(v - v[i]) ** p).sum(axis=1).round(12)
        d[i] = np.inf
        assert near == np.lexsort((np.arange(len(v)), d))[:5].tolist()


def test_regions_share_the_rows_evenly():
    v = np.random.default_rng(3).normal(size=(20_000, 3))
    sizes = np.bincount(place(learn_cuts(v[:4000], 64), v))
    assert len(sizes) == 64 and sizes.max() < 2 * len(v) / 64


@pytest.mark.parametrize("p", [1.0, 2.0])
def test_leaves_of_a_region_change_no_result(spark, p):
    v, _ = _scattered(spark)
    q, ids = v[::7], np.arange(len(v))
    # Some queries come with a bound from elsewhere, others with none.
    within = np.where(np.arange(len(q)) % 2, np.inf, 0.4)
    by_leaves = nearest_by_leaves(q, ids[::7], v, ids, within, 5, p, True, leaf_rows=100)
    for got, expected in zip(by_leaves, nearest(q, ids[::7], v, ids, within, 5, p, True)):
        assert got.tolist() == expected.tolist()


def test_an_exact_search_moves_few_copies_of_its_queries(spark, monkeypatch):
    """Regions grow with the corpus, so most queries visit few of them."""
    monkeypatch.setattr(regions, "REGION_ROWS", 50)
    moved = []
    meet = regions._meet
    monkeypatch.setattr(regions, "_meet", lambda visits, *rest: moved.append(visits.count()) or meet(visits, *rest))
    _, df = _scattered(spark, 20_000)
    region_knn(df.where("id % 5 = 0"), df, "id", "id", "v", 5)
    assert len(moved) == 2 and moved[0] == 4000 and moved[1] < 5 * moved[0]


def test_few_visits_keep_most_neighbours(spark):
    _, df = _scattered(spark)
    q = df.where("id % 5 = 0")
    exact = region_knn(q, df, "id", "id", "v", 5, region_rows=100).toPandas()
    few = region_knn(q, df, "id", "id", "v", 5, max_visits=4, region_rows=100).toPandas()
    assert few.groupby("qid").size().eq(5).all()
    assert len(few.merge(exact, on=["qid", "neighbor"])) > 0.9 * len(exact)
