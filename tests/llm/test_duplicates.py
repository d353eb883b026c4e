"""Near duplicates, repeated passages and near vectors against all-pairs searches."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from glasswing.llm import components, jaccard, lattice, repeats
from tests.llm.tables import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, links):
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def versions():
    """Texts with copies, edits of every size and one passage that many share."""
    rng, passage, texts = random.Random(5), prose(50, 20), []
    for seed in range(12):
        base = prose(seed, rng.randint(4, 150))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper() if edits == 1 else "\n".join(words + passage * (edits == 2)))
    return texts


def test_components_find_the_smallest_id(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    plain = smallest_reachable({i for link in links for i in link}, links)
    assert {i: found.get(i, i) for i in plain} == plain


def test_near_duplicates_equal_all_pairs(spark):
    texts = [t for t in odd_texts() if not isinstance(t, tuple)] + versions()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(i, j) for i, x in enumerate(sets) for j in range(i) if (y := sets[j]) and x and 100 * len(x & y) >= 80 * len(x | y)]
    plain = smallest_reachable(range(len(texts)), links)
    rows = jaccard.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), plain[i]) for i, s in enumerate(sets)}


def test_texts_of_one_full_tile_meet_in_blocks(spark, monkeypatch):
    """A tile of 90 made-up texts, 30 of them with a near copy of another group, gives those pairs and no others."""
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 63, 100).astype(np.uint64)) for _ in range(60)]
    sets += [np.unique(np.append(s[5:], rng.integers(0, 1 << 63, 5).astype(np.uint64))) for s in sets[:30]]
    table = spark.createDataFrame([(i, len(s), jaccard.bitmap(s).view(np.int64).tolist()) for i, s in enumerate(sets)], "row long, n long, values array<long>")
    tiles = table.selectExpr("7L as key", "row")
    groups = spark.createDataFrame([(i, 30) for i in range(30, 60)], "row long, own long")
    found = {tuple(r) for r in jaccard._across(tiles, groups, table, 80).collect()}
    assert found == {(i, i + 60) for i in range(30)}


def test_near_duplicates_keep_null_and_repeated_ids(spark):
    rows = jaccard.near_duplicates(documents(spark, odd_texts())).collect()
    assert Counter(r.doc_id for r in rows) == Counter([None, *range(8), 4, 99])
    assert next(r for r in rows if r.doc_id is None).component_id is None
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0


def test_repeats_equal_a_plain_search(spark):
    texts = [t for t in odd_texts() if not isinstance(t, tuple)] + versions()
    first = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (rows[i].n_words, rows[i].n_removed, WORD.findall(rows[i].text or "")) == (len(words), len(gone), kept)
        assert gone or rows[i].text == text


def test_repeats_keep_every_row(spark):
    docs = documents(spark, odd_texts())
    out = repeats.remove_repeats(docs)
    assert out.count() == docs.count() and set(out.columns) == {*docs.columns, "n_removed"}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 32))
    near = np.concatenate([base, base + 0.12 * rng.standard_normal(base.shape), base + 0.2 * rng.standard_normal(base.shape), 3 * base, base[:5]])
    labels = [int(x) for x in rng.integers(0, 2, 30)] * 4 + [0] * 5
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(near, labels))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] + [1.0] * 31, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in lattice.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(linked, False)
    got, true = sum(found[i].n_links for i in range(len(rows))), int(linked.sum())
    assert 0.98 * true <= got <= true
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)


def test_vectors_of_any_length_and_rows_with_one_id(spark):
    x, y = [3.0, 4.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, x, 0), (1, y, 0), (2, [v * 1e-170 for v in x], 0), (3, [v * 1e160 for v in x], 0), (4, y, 0), (4, y, 0), (5, [1.0, 0.0], 0)]
    found = lattice.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 1), (4, 2, 1), (5, 0, 5)]
    assert lattice.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_lattice_points_are_nearest():
    x = np.random.default_rng(6).normal(size=(200, 8)) * 2
    points = lattice.e8(x) / 2
    assert np.all((points.sum(axis=1) % 2 == 0) & (np.ptp(points % 1, axis=1) == 0))
    assert ((x - points) ** 2).sum(axis=1).max() <= 1 + 1e-9
