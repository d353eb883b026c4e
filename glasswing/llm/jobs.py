"""Corpus jobs of (spark, tables_folder): each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.llm import annuli, balltree, jaccard, languages, lattice, licenses, packing, pieces, quality, repeats, secrets, toxicity
from glasswing.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
TOXIC_FROM = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The quarter of documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth training on, and the measures behind it."""
    return quality.assess(read_table(spark, tables, "documents")).drop("clean_text")


def license_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Under which licences does each document say it stands?"""
    return licenses.scan(read_table(spark, tables, "documents"))


def sentencepiece_round_trip(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL, folder)
    decoded = pieces.decode(pieces.encode(read_table(spark, tables, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Where does each document hold passwords, keys and tokens?"""
    names = F.array(*map(F.lit, secrets.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return secrets.scan(read_table(spark, tables, "documents")).select(
        "doc_id", count(0), count(1), count(2), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    profiles = languages.learn(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return languages.predict(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is each document toxic, and which labelled documents say so?"""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic").where(~held_out())
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def shingle_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles."""
    return jaccard.near_duplicates(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the words that stay."""
    done = repeats.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return lattice.near_duplicates(read_table(spark, tables, "embeddings"))


def packed_sequences(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer_file(WORD_MODEL, folder))


def vector_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return annuli.top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to look for leaked passages."""
    return balltree.ranked(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
