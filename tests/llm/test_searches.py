"""Exact searches against comparisons of every query with every row; all vectors and texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from glasswing.llm import annuli, balltree

from .tables import documents, odd_texts, prose

VECTORS = "vec_id long, embedding array<double>, label int, row string, cell int, dist double"


def table(spark, rows):
    """Vectors with extra columns whose names the search uses itself."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, "x", 1, None) for i, v in rows], VECTORS)


def every_product(rows, k=5):
    """The highest products of each row with an id divisible by 50, by plain comparison."""
    known = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(known):
        if i % 50 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for other, (j, v) in enumerate(known) if other != at)[:k]
            out += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(found)]
    return sorted(out)


def clusters(n: int, width: int, spread: float) -> list:
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, width))
    return [(i, (centres[i % 6] + spread * rng.standard_normal(width)).tolist()) for i in range(n)]


@pytest.mark.parametrize("rows", [
    clusters(900, 4, 0.05),
    clusters(300, 70, 1.0),
    [(i, [1.0, 2.0]) for i in range(700)] + [(50, [3.0, -1.0]), (50, [0.5, 0.5])],
    [(0, None), (50, []), (100, [1.0, None]), (150, [math.nan, 1.0]), (200, [math.inf]), (None, [1.0]), (250, [0.0, 0.0]), (3, [1.0]), (4, [1.0, -2.0, 3.0])],
    [(0, [1.0])],
    [(0, [90_000.0, 1.0]), (50, [-70_000.5, 3.0]), (1, [80_000.0, 2.0]), (2, [1.0, 1.0])],
    [],
], ids=["clustered", "scattered", "copies", "odd", "alone", "large", "none"])
def test_products_equal_a_full_comparison(spark, rows):
    found = annuli.top_products(table(spark, rows), F.col("vec_id") % 50 == 0, unit_values=64)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_product(rows)


def test_annuli_that_cannot_hold_better_vectors_stay_closed():
    rng = np.random.default_rng(1)
    x = np.floor(np.concatenate([rng.normal(0, 1, (5000, 3)), [[0, 0, 0]]]) * 100)
    space = annuli.Space(x[-1:], int((x * x).sum(axis=1).max()))
    dist = space.to_pivots(x, query=False)[:, 0]
    order = np.argsort(dist)
    reads = []

    class Spy(np.ndarray):
        def __getitem__(self, part):
            reads.append(part)
            return np.asarray(self)[part]

    unit = {"x": x[order].view(Spy), "dist": dist[order], "vec_id": order, "row": order}
    query = x[order[-1:]]
    annuli.search(space, query, space.to_pivots(query, query=True)[:, 0], np.array([-1e18]), np.array([-1]), unit, 5)
    assert 0 < len(reads) < len(x) / annuli.STEP


def full_ranking(docs, items, k=10):
    """Scores of every item and document by the formula, one by one."""
    words = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = [(i, c) for i, t in docs if (c := words(t))]
    n, total, df = len(docs), sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in docs:
            damp = 25 + 75 * c.total() * n // total
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damp)) for t, r in words(text).items() if c[t])
            if score:
                found.append((-score, i is None, i))
        out += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:k])]
    return sorted(out)


def test_ranking_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(balltree, "TREE", 40)
    monkeypatch.setattr(balltree, "LEAF", 3)
    monkeypatch.setattr(balltree, "BLOCK_TERMS", 30)
    words = prose(3, 60)
    texts = odd_texts() + [" ".join(words[(i * k) % 60] for k in range(1, 12 + i % 7)) for i in range(150)] + ["ÉCOLE École 12ab-cd_ef"]
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    items = [(1, " ".join(words[:9]).upper()), (2, None), (3, ""), (4, "nowhere"), (5, "école CD 12AB"), (6, " ".join(words[::7] * 2)), (6, words[3])]
    found = balltree.ranked(documents(spark, texts), spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, at string"))
    assert sorted(map(tuple, found.collect())) == full_ranking(rows, items)


def test_ranking_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert balltree.ranked(documents(spark, []), items).count() == 0
    assert balltree.ranked(documents(spark, ["a b"]), items.limit(0)).count() == 0


def test_bounds_hold_for_every_document_of_a_node():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 9, 400)
    at = np.concatenate([rng.choice(50, s, replace=False) for s in sizes])
    values, weights = rng.integers(1, 900_000, len(at)), rng.integers(0, 9000, 50)
    tree = balltree.Tree(np.arange(400), at, values, sizes, np.sqrt(weights))
    asked = np.arange(0, 50, 3)
    item = balltree.Item(asked, weights[asked], np.sqrt(weights[asked]), float(np.sqrt(weights[asked].sum())))
    dense = np.zeros(50, np.int64)
    dense[asked] = weights[asked]

    def highest(node: int) -> int:
        if node in tree.leaves:
            _, terms, held, starts = tree.leaves[node]
            best = int(np.add.reduceat(dense[terms] * held, starts).max())
        else:
            best = max(map(highest, tree.children[node]))
        assert best <= tree.bound(node, item)
        return best

    assert highest(0) == -tree.search(item, [], 1)[0][0]
