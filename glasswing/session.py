"""Spark session defaults and the shared folder for intermediate tables.

Jobs never pick machine-local scratch space: anything they must materialise
(a cut lineage, a stream's state, a quarantine table) goes under the folder
that the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent (a laptop or a test) do we set one, and the caller says where.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "glasswing", **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; set to ``default`` only when unset.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if default is None:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass a shared folder as the default"
        )
    spark.conf.set(CHECKPOINT_KEY, default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "glasswing", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written under the shared folder, or to ``path``, and read back.

    For tables that several jobs read again: they survive a lost executor, and nothing
    stays in memory for later jobs.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, the shuffle files of every query go as soon as it ends.

    Otherwise they stay until the driver happens to collect garbage, so a long row of
    jobs holds the files of all of them on disk at once.
    """
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)
