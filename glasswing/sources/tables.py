"""Reading input tables and removing re-sent copies.

Every table lives in ``<root>/<name>.parquet``.  The loaders here know which
columns identify a row, so a re-sent identical copy is dropped with a
shuffle on those key columns only (``dropDuplicates(keys)``) instead of a
comparison of whole rows, which would hash wide array columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns that identify a row of each input table that may hold a row twice.
ROW_KEYS = {
    "housing": ["tract_id"],
    "scores": ["score_id"],
    "train_steps": ["run_id", "rank", "step"],
    "model_nodes": ["model_id", "tree", "node"],
    "model_weights": ["model_id", "class_index", "feature"],
}


# Tables that log each row once: they are read as they are, without a shuffle.
ONCE = {"trials", "param_snaps", "input_grads", "review_lines", "images", "embeddings"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one input table, copies included."""
    return spark.read.parquet(table_path(root, name))


def read_unique(spark: SparkSession, root: str, name: str, where=None) -> DataFrame:
    """One row per identity key of the table (identical re-sent copies counted once).

    ``where`` filters before the de-duplication: copies are identical, so the
    result is the same, and the predicate reaches the Parquet scan.  Tables that log each
    row once need no such step.  Others without a key (logged activations) fall back to
    whole-row ``distinct``.
    """
    df = read_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    if name in ONCE:
        return df
    keys = ROW_KEYS.get(name)
    if keys is None:
        return df.distinct()
    return df.dropDuplicates(keys)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV export with a header; a declared schema avoids an inference pass."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
