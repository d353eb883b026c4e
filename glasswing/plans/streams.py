"""Streaming jobs over the training step log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from glasswing.session import scratch_path
from glasswing.sources.tables import table_path
from glasswing.plans import training as _training
from glasswing.streaming import history as S


def epoch_rollup_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the history stream over the step log until it is consumed; return the table."""
    out = out or scratch_path(spark, "history_stream")
    S.run_history_stream(spark, table_path(root, "train_steps"), out, os.path.join(out, "_checkpoint"))
    return S.read_history(spark, out)


def training_events_stream(spark: SparkSession, root: str, out: str | None = None, ended: bool = True) -> DataFrame:
    """Run the event stream over the step log until it is consumed; return the events.

    Pass ``ended=False`` while the log still grows: events of epochs that may yet
    change then wait for a later run with the same ``out``.
    """
    out = out or scratch_path(spark, "events_stream")
    S.run_history_stream(spark, table_path(root, "train_steps"), out, os.path.join(out, "_checkpoint"),
                         with_events=True)
    if ended:
        S.flush_events(spark, out)
    return S.read_events(spark, out)


# Reference SQL: after all input is consumed the streams equal the batch jobs.
EPOCH_ROLLUP_STREAM_SQL = _training.EPOCH_ROLLUP_SQL
TRAINING_EVENTS_STREAM_SQL = _training.TRAINING_EVENTS_SQL
