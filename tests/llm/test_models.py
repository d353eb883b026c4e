"""Language and toxicity models on held-out texts, and the pipeline as a whole."""

from __future__ import annotations

import os

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from glasswing.llm import jobs, languages, toxicity
from tests.llm.tables import documents, odd_texts, prose


def test_languages_are_right_on_held_out_texts(spark, sf):
    rows = jobs.language_id(spark, sf).join(spark.read.parquet(os.path.join(sf, "documents.parquet")).select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_language_of_odd_texts(spark):
    rows = languages.predict(documents(spark, [*odd_texts(), "12 !?"]), {"en": ["e", "t", "th"], "fr": ["é", "e"]}).collect()
    assert {r.lang_pred for r in rows if r.doc_id in (0, 1, 2, 11)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in languages.predict(documents(spark, odd_texts()), {}).collect()} == {"und"}


def test_toxic_texts_are_found_with_their_evidence(spark):
    # Made-up insults mark the toxic texts.
    texts = [" ".join(prose(i, 40) + ["blarg", "zonk"] * (i % 5 == 0)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)] + [(None, 1), (151, None)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((rows[i].score >= 0.3) == (i % 5 == 0) for i in range(150, 200))
    assert all(e % 5 == 0 for e in rows[195].evidence) and rows[195].evidence
    assert toxicity.score(documents(spark, odd_texts()), toxicity.learn(docs, labels.where("false"))).count() == len(odd_texts())


def test_block_index_finds_the_exact_nearest():
    rng = np.random.default_rng(2)
    weights = rng.random((20, 640)) * (rng.random((20, 640)) < 0.2)
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    index = toxicity.Index(toxicity.Model({str(i): (i, 1.0) for i in range(20)}, weights, np.zeros(640), np.ones(640), np.arange(640), 0.1, 0.1))
    query = {1: 0.6, 4: 0.8}
    _, cosines = index.nearest(query, 10)
    assert np.allclose(cosines, np.sort(0.6 * weights[1] + 0.8 * weights[4])[::-1][:10])


def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    packed = corpus_pipeline.run(spark, odd)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, other = (" ".join(prose(seed, 60)) for seed in (21, 22, 23, 24))
    rows = [(5, one), (5, one), (None, two), (None, two), (9, three), (3, three), (9, other), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(5, one), (0, two), (3, three), (9, other)])


def test_every_stage_keeps_columns_of_any_name(spark):
    """Columns that bear the names of working columns stay as they are."""
    names = ["_known", "_others", "_spans", "_row", "row", "id", "key", "n", "unit", "component_id"]
    docs = documents(spark, [" ".join(prose(i, 40)).capitalize() + "." for i in range(6)] * 2)
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert docs.columns[-len(names) :] == names and rows
        assert all(r[name] == f"own {name}" for r in rows for name in names)
