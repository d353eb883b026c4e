"""The streaming history and events equal the batch jobs, also after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from glasswing.plans import streams, training
from glasswing.streaming import history as S
from tests.compare import assert_same


def test_stream_history_and_events_equal_batch(spark, odd, tmp_path):
    hist = streams.epoch_rollup_stream(spark, odd, out=str(tmp_path / "h")).toPandas()
    assert_same(hist, training.epoch_rollup(spark, odd).toPandas())
    ev = streams.training_events_stream(spark, odd, out=str(tmp_path / "e")).toPandas()
    assert_same(ev, training.training_events(spark, odd).toPandas())


def test_restart_from_checkpoint_adds_nothing(spark, sf, tmp_path):
    out = str(tmp_path / "r")
    steps = os.path.join(sf, "train_steps.parquet")
    S.run_history_stream(spark, steps, out, os.path.join(out, "_ck"), with_events=True)
    S.flush_events(spark, out)
    first = S.read_events(spark, out).count()
    S.run_history_stream(spark, steps, out, os.path.join(out, "_ck"), with_events=True)
    S.flush_events(spark, out)
    assert S.read_events(spark, out).count() == first
    assert_same(S.read_history(spark, out).toPandas(), training.epoch_rollup(spark, sf).toPandas())


def test_many_micro_batches_with_late_and_repeated_rows(spark, sf, tmp_path):
    """Steps arrive in ten files ordered by arrival time; about 5% of rows arrive
    five hours after their logged time and about 3% are delivered again in the
    next file (a made-up delivery order of the real step log)."""
    from pyspark.sql import functions as F

    from glasswing.functions.columns import uniform

    steps = spark.read.parquet(os.path.join(sf, "train_steps.parquet"))
    late = uniform(11, "run_id", "rank", "step") < 0.05
    arrival = F.col("logged_at").cast("timestamp").cast("long") + F.when(late, 5 * 3600).otherwise(0)
    tagged = steps.withColumn("_arrival", arrival)
    cuts = tagged.approxQuantile("_arrival", [i / 10 for i in range(1, 10)], 0.0)
    chunk = F.lit(0)
    for c in cuts:
        chunk = chunk + (F.col("_arrival") > c).cast("int")
    tagged = tagged.withColumn("_chunk", chunk)
    again = tagged.where(uniform(13, "run_id", "rank", "step") < 0.03).withColumn("_chunk", F.least(F.col("_chunk") + 1, F.lit(9)))
    folder = tmp_path / "arrivals"
    for i in range(10):
        part = tagged.where(F.col("_chunk") == i).unionByName(again.where(F.col("_chunk") == i))
        part.drop("_arrival", "_chunk").coalesce(1).write.parquet(str(folder / f"f{i:02d}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(sorted(folder.glob("f*/*.parquet"))):
        os.link(f, flat / f"part-{i:03d}.parquet")
    out = str(tmp_path / "out")
    S.run_history_stream(spark, str(flat), out, os.path.join(out, "_ck"), with_events=True, files_per_trigger=1)
    S.flush_events(spark, out)
    assert_same(S.read_history(spark, out).toPandas(), training.epoch_rollup(spark, sf).toPandas())
    assert_same(S.read_events(spark, out).toPandas(), training.training_events(spark, sf).toPandas())
    assert spark.read.parquet(os.path.join(out, "history")).select("v").distinct().count() >= 10


def test_a_stop_inside_a_batch_loses_and_repeats_nothing(spark, sf, tmp_path, monkeypatch):
    """The job is killed after part of a batch was written, then started anew; and so for every batch."""
    steps = spark.read.parquet(os.path.join(sf, "train_steps.parquet"))
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    seconds = "cast(cast(logged_at as timestamp) as long)"
    cuts = steps.selectExpr(f"percentile_approx({seconds}, array(0.3, 0.6))").first()[0]
    parts = [f"{seconds} <= {cuts[0]}", f"{seconds} > {cuts[0]} and {seconds} <= {cuts[1]}", f"{seconds} > {cuts[1]}"]
    run = lambda: S.run_history_stream(spark, log, out, os.path.join(out, "_ck"), with_events=True)
    write_events = S._append_events

    def killed(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    for part in parts:
        before = S.history_until(spark, out)
        seen = None if before is None else before.toPandas()
        steps.where(part).coalesce(1).write.mode("append").parquet(log)
        monkeypatch.setattr(S, "_append_events", killed)
        with pytest.raises(StreamingQueryException):
            run()
        # The batch's rows are there, but do not count yet.
        after = S.history_until(spark, out)
        assert (after is None) if seen is None else assert_same(after.toPandas(), seen) is None
        monkeypatch.setattr(S, "_append_events", write_events)
        run()
    S.flush_events(spark, out)
    assert_same(S.read_history(spark, out).toPandas(), training.epoch_rollup(spark, sf).toPandas())
    events = spark.read.parquet(os.path.join(out, "events")).select("run_id", "epoch", "event", "value").toPandas()
    assert_same(events, training.training_events(spark, sf).toPandas())


def test_a_log_that_grows_between_runs_keeps_no_early_events(spark, sf, tmp_path):
    """The first run sees half of the log, cut in the middle of epochs."""
    steps = spark.read.parquet(os.path.join(sf, "train_steps.parquet"))
    middle = steps.selectExpr("percentile_approx(cast(cast(logged_at as timestamp) as long), 0.5)").first()[0]
    early = f"cast(cast(logged_at as timestamp) as long) <= {middle}"
    log, out = str(tmp_path / "train_steps.parquet"), str(tmp_path / "out")
    steps.where(early).coalesce(1).write.parquet(log)
    streams.training_events_stream(spark, str(tmp_path), out=out, ended=False).count()
    steps.where(f"not ({early})").coalesce(1).write.mode("append").parquet(log)
    events = streams.training_events_stream(spark, str(tmp_path), out=out).toPandas()
    assert_same(events, training.training_events(spark, sf).toPandas())


def test_a_log_without_events_gives_an_empty_table(spark, sf, tmp_path):
    steps = spark.read.parquet(os.path.join(sf, "train_steps.parquet"))
    steps.where("epoch = 1").coalesce(1).write.parquet(str(tmp_path / "train_steps.parquet"))
    events = streams.training_events_stream(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert events.columns == ["run_id", "epoch", "event", "value"] and events.count() == 0


def test_small_files_share_a_batch_and_settings_return(spark, sf, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    spark.read.parquet(os.path.join(sf, "train_steps.parquet")).repartition(12).write.parquet(log)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    S.run_history_stream(spark, log, out, os.path.join(out, "_ck"))
    assert spark.read.parquet(os.path.join(out, "batches")).count() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same(S.read_history(spark, out).toPandas(), training.epoch_rollup(spark, sf).toPandas())


def test_state_has_at_most_one_partition_for_each_core(spark):
    """Every partition's state is saved with every micro-batch, so more of them only add files."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        with S._state_settings(spark):
            assert int(spark.conf.get(name)) == spark.sparkContext.defaultParallelism
        assert spark.conf.get(name) == "500"
    finally:
        spark.conf.set(name, before)


def test_a_table_of_one_file_streams_from_any_store(spark, sf, tmp_path):
    """The path names its file system, here through a mount table, so only Spark can look behind it."""
    steps = spark.read.parquet(os.path.join(sf, "train_steps.parquet")).where("epoch < 4")
    steps.coalesce(1).write.parquet(str(tmp_path / "parts"))
    part, = (tmp_path / "parts").glob("*.parquet")
    (tmp_path / "store").mkdir()
    os.link(part, tmp_path / "store" / "train_steps.parquet")
    spark.conf.set("fs.viewfs.mounttable.logs.link./in", (tmp_path / "store").as_uri())
    history = streams.epoch_rollup_stream(spark, "viewfs://logs/in", out=str(tmp_path / "out")).toPandas()
    assert_same(history, training.epoch_rollup(spark, str(tmp_path / "store")).toPandas())


def test_only_a_table_that_is_a_file_counts_as_one():
    assert S._is_file("/a b/t.parquet", ["file:///a%20b/t.parquet"])
    assert S._is_file("hdfs:///a/t.parquet", ["hdfs://host:8020/a/t.parquet"])
    assert not S._is_file("/a/t.parquet", ["file:///a/t.parquet/t.parquet"])
    assert not S._is_file("/a/t.parquet", ["file:///a/t.parquet/1.parquet", "file:///a/t.parquet/2.parquet"])
