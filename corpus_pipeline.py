"""From raw documents to packed training sequences, one written table at a time.

``run`` applies the stages in order.  Each stage reads what the one before it kept,
written as Parquet in the shared scratch folder, so a lost executor costs a part of
one stage only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.llm import jaccard, jobs, packing, quality, repeats, secrets
from glasswing.llm.components import written
from glasswing.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that fail the quality rules, and documents that fail them."""
    return quality.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the row with the smallest ``doc_id`` of each group of near duplicates.

    Ids may repeat or be missing, so rows are told apart by a key of their own, which is
    written with them, as it could change if it were computed again.
    """
    # The row stands aside as one value, so its columns may have any names.
    rows = written(docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "rows")
    groups = written(jaccard.near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text")), "groups")
    linked = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id"), "component_id")
    members = linked.unionByName(linked.select(F.col("component_id").alias("id"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    firsts = members.join(rows.select("id", "row.doc_id"), "id").groupBy("component_id").agg(F.min_by("id", order).alias("id"))
    copies = members.select("id").join(firsts.select("id"), "id", "left_anti")
    return rows.join(copies, "id", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; documents left without words go."""
    return repeats.remove_repeats(docs).where("n_words > n_removed").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every token in a training sequence."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_MODEL))


STAGES = [
    ("quality rules", keep_clean),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in the tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
