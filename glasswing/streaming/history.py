"""Training histories maintained continuously from a step log that arrives as a
stream, with rows up to six hours late and repeated rows.

Pipeline: ``readStream`` of the step files -> watermark on ``logged_at`` ->
``dropDuplicates`` on the row identity (state expires with the watermark) ->
streaming ``groupBy(run_id, epoch)`` in update mode, whose state holds the
running sums of every epoch -> ``foreachBatch``:

* the changed history rows are appended to ``<out>/history``, one partition ``v`` per
  micro-batch.  The newest row of an epoch holds all that is known of it, so nothing
  is rewritten.  A row counts only once the batch has left its mark in ``<out>/batches``,
  the last thing that it writes.  A job that stops earlier repeats the batch after its
  restart: the same rows are then written again, and copies of them change nothing;
* events (spikes, plateaus, divergence) are appended to ``<out>/events`` for
  epochs that can no longer change: their last row is older than the newest
  row seen minus the allowed lateness.  An anti-join on (run, epoch, event)
  means no event is ever written twice, also after a restart.

When the input is exhausted, :func:`flush_events` writes the events of the
remaining epochs.  Restarting with the same checkpoint folder resumes from the
stored state and offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators.history import HISTORY_COLUMNS, epoch_aggregates, training_events

KEYS = ["run_id", "epoch"]
EVENT_KEYS = ["run_id", "epoch", "event"]
LATENESS_SECONDS = 6 * 3600
# A row exactly at the watermark would already count as too late.
WATERMARK = f"{LATENESS_SECONDS + 1} seconds"
BATCH_BYTES = 256 << 20


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings that a stream takes over when it starts.

    Every micro-batch saves the state of each partition, with rows or without, and holds a
    bounded number of bytes, so there is one partition for each core.  A batch without input could only drop old state, which
    the next one with input does as well.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _is_file(path: str, files: list[str]) -> bool:
    """Whether a table's path is its only file; tells so for any store that Spark reads."""
    plain = lambda name: re.sub("^[a-z0-9+.-]+:/*", "/", name)
    return len(files) == 1 and plain(unquote(files[0])).endswith(os.path.normpath(plain(path)))


def step_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The step log as a de-duplicated stream with a six-hour watermark.

    A micro-batch takes ``files_per_trigger`` files, or by default as many as hold ``BATCH_BYTES``.
    """
    table = spark.read.parquet(path)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(table.schema).option(*limit)
    if _is_file(path, table.inputFiles()):
        # A table stored as one file: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return (
        reader.parquet(path)
        .withColumn("logged_at", F.col("logged_at").cast("timestamp"))
        .withWatermark("logged_at", WATERMARK)
        .dropDuplicates(["run_id", "rank", "step", "logged_at"])
    )


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None if nothing was written yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def history_until(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame | None:
    """The newest row of every run and epoch, as of one batch or of the last finished one."""
    if batch_id is None:
        marks = _read(spark, os.path.join(out, "batches"))
        batch_id = None if marks is None else marks.agg(F.max("batch")).first()[0]
    rows = None if batch_id is None else _read(spark, os.path.join(out, "history"))
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in (*KEYS, "v")]
    newest = rows.where(F.col("v") <= batch_id).groupBy(*KEYS).agg(F.max_by(F.struct(*values), "v").alias("row"))
    return newest.select(*KEYS, "row.*")


def _all_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    df = _read(spark, path)
    return None if df is None else df.drop("v").dropDuplicates(keys)


def _append_events(spark: SparkSession, history: DataFrame, out: str, batch_id: int, final_only: bool) -> None:
    events = training_events(history, keep=["last_logged_at"])
    if final_only:
        # No epoch's newest row is older than its earlier ones, so all rows tell the newest time.
        newest = _read(spark, os.path.join(out, "history")).where(F.col("v") <= batch_id).agg(F.max("last_logged_at")).first()[0]
        if newest is None:
            return
        # An event needs its epoch and the five before it to be final; epochs
        # of a run become final in order, so checking the event's epoch suffices.
        events = events.where(F.col("last_logged_at") < F.lit(newest) - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS"))
    events = events.drop("last_logged_at")
    done = _all_rows(spark, os.path.join(out, "events"), EVENT_KEYS)
    if done is not None:
        events = events.join(done.select(*EVENT_KEYS), EVENT_KEYS, "left_anti")
    events.withColumn("v", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("v").parquet(
        os.path.join(out, "events"))


def run_history_stream(spark: SparkSession, steps_path: str, out: str, checkpoint: str,
                       with_events: bool = False, files_per_trigger: int | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    agg = step_stream(spark, steps_path, files_per_trigger).groupBy(*KEYS).agg(
        *epoch_aggregates(None), F.max("logged_at").alias("last_logged_at")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        version = F.lit(batch_id).cast("long")
        batch.withColumn("v", version).write.mode("append").partitionBy("v").parquet(os.path.join(out, "history"))
        history = history_until(spark, out, batch_id) if with_events else None
        if history is not None:
            _append_events(spark, history, out, batch_id, final_only=True)
        spark.range(1).select(version.alias("batch")).coalesce(1).write.mode("append").parquet(os.path.join(out, "batches"))

    with _state_settings(spark):
        q = (agg.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def flush_events(spark: SparkSession, out: str) -> None:
    """At the end of the input every epoch is final: append the remaining events."""
    history = history_until(spark, out)
    if history is not None:
        _append_events(spark, history, out, 1 << 40, final_only=False)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    return history_until(spark, out).select(*HISTORY_COLUMNS)


def read_events(spark: SparkSession, out: str) -> DataFrame:
    events = _all_rows(spark, os.path.join(out, "events"), EVENT_KEYS)
    if events is None:
        events = training_events(read_history(spark, out)).where("false")
    return events.select("run_id", "epoch", "event", "value")
