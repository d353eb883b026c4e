"""Training histories of many runs: per-batch logs rolled up to epochs, curves,
events (spikes, plateaus, divergence) and best epochs.

The step log is the large table; it is reduced by one hash aggregation keyed by
(run, epoch) whose partial aggregation runs before the shuffle, so a run that
holds a large share of the steps costs no more than its share of the scan.
Every later step works on the history, which has one row per run and epoch,
and its windows are partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["run_id", "epoch", "train_loss", "train_acc", "val_loss", "val_acc", "grad_norm", "lr",
                   "train_batches", "nan_batches"]


def epoch_aggregates(steps: DataFrame | None = None) -> list:
    """Aggregate expressions of one history row (shared by batch and stream jobs)."""
    train = F.col("phase") == "train"
    val = F.col("phase") == "val"
    ok_loss = ~F.isnan("loss")
    bs = F.col("batch_size").cast("double")

    def wmean(phase):
        return F.sum(F.when(phase & ok_loss, F.col("loss") * bs)) / F.sum(F.when(phase & ok_loss, bs))

    def acc(phase):
        has = phase & F.col("correct").isNotNull()
        return F.sum(F.when(has, F.col("correct").cast("double"))) / F.sum(F.when(has, bs))

    gn = F.when(train & F.col("grad_norm").isNotNull(), F.col("grad_norm"))
    return [
        wmean(train).alias("train_loss"),
        acc(train).alias("train_acc"),
        wmean(val).alias("val_loss"),
        acc(val).alias("val_acc"),
        F.sqrt(F.avg(gn * gn)).alias("grad_norm"),
        F.max(F.when(train, F.col("lr"))).alias("lr"),
        F.count_if(train).cast("long").alias("train_batches"),
        F.count_if(F.isnan("loss")).cast("long").alias("nan_batches"),
    ]


def epoch_rollup(steps: DataFrame) -> DataFrame:
    """One history row per run and epoch from a de-duplicated step log."""
    return steps.groupBy("run_id", "epoch").agg(*epoch_aggregates(steps))


def training_curves(history: DataFrame, small: float | None = 0.01) -> DataFrame:
    gap = F.col("train_loss") - F.col("val_loss")
    g = F.col("grad_norm")
    status = F.when(g < 1e-4, "vanishing").when(g > 100, "exploding")
    if small is not None:
        status = status.when(g < small, "small")
    status = F.when(g.isNotNull(), status.otherwise("normal"))
    w = Window.partitionBy("run_id").orderBy("epoch")
    return history.select(
        "run_id", "epoch", "train_loss", "val_loss", gap.alias("gap"),
        F.when(F.abs(gap) <= 0.01, "flat").when(gap < -0.01, "train_below_val")
        .when(gap > 0.01, "train_above_val").alias("direction"),
        "grad_norm", status.alias("grad_status"),
        F.row_number().over(w).cast("int").alias("epoch_index"),
        F.count(F.lit(1)).over(Window.partitionBy("run_id")).cast("int").alias("n_epochs"),
    )


def training_events(history: DataFrame, spike: float = 1.5, divergence: float = 1.3,
                    plateau_rows: int = 6, plateau_range: float = 0.001, keep: list[str] | None = None) -> DataFrame:
    """run_id, epoch, event, value for every spike, plateau and divergence, and the epoch's columns in ``keep``."""
    keep = keep or []
    w = Window.partitionBy("run_id").orderBy("epoch")
    frame = w.rowsBetween(-(plateau_rows - 1), 0)
    h = history.select(
        "run_id", "epoch", "train_loss", "val_loss", *keep,
        F.lag("train_loss").over(w).alias("_pt"),
        F.lag("val_loss").over(w).alias("_pv"),
        F.count(F.lit(1)).over(frame).alias("_rows"),
        F.count("train_loss").over(frame).alias("_nn"),
        (F.max("train_loss").over(frame) - F.min("train_loss").over(frame)).alias("_range"),
    )
    is_spike = F.coalesce(F.col("train_loss") > spike * F.col("_pt"), F.lit(False))
    is_plateau = (F.col("_rows") == plateau_rows) & (F.col("_nn") == plateau_rows) & (F.col("_range") < plateau_range)
    is_div = F.coalesce(
        (F.col("val_loss") > divergence * F.col("_pv")) & (F.col("train_loss") < F.col("_pt")), F.lit(False)
    )
    events = F.array(
        F.when(is_spike, F.struct(F.lit("spike").alias("event"), F.col("train_loss").alias("value"))),
        F.when(is_plateau, F.struct(F.lit("plateau").alias("event"), F.col("train_loss").alias("value"))),
        F.when(is_div, F.struct(F.lit("divergence").alias("event"), F.col("val_loss").alias("value"))),
    )
    return h.select("run_id", "epoch", *keep, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select(
        "run_id", "epoch", "e.event", "e.value", *keep
    )


def best_epoch(history: DataFrame, overfit: float = 0.15, mild: float = 0.05) -> DataFrame:
    """Earliest best validation loss and accuracy, and the final accuracy gap."""
    agg = history.groupBy("run_id").agg(
        F.min(F.when(F.col("val_loss").isNotNull(), F.struct(F.col("val_loss"), F.col("epoch")))).alias("_bl"),
        F.min(F.when(F.col("val_acc").isNotNull(), F.struct((-F.col("val_acc")).alias("n"), F.col("epoch")))).alias("_ba"),
        F.max(F.struct(F.col("epoch"), F.col("train_acc"), F.col("val_acc"))).alias("_last"),
    )
    gap = F.col("_last.train_acc") - F.col("_last.val_acc")
    return agg.select(
        "run_id",
        F.col("_bl.epoch").alias("best_loss_epoch"), F.col("_bl.val_loss").alias("best_loss"),
        F.col("_ba.epoch").alias("best_acc_epoch"), (-F.col("_ba.n")).alias("best_acc"),
        gap.alias("final_gap"),
        F.when(gap > overfit, "overfit").when(gap > mild, "mild").when(gap.isNotNull(), "healthy").alias("verdict"),
    )


def run_summary(history: DataFrame, events: DataFrame, best: DataFrame) -> DataFrame:
    runs = history.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.max(F.struct("epoch", "train_loss", "val_loss")).alias("_last"),
        F.count_if(F.col("grad_norm") > 100).cast("long").alias("exploding_epochs"),
        F.count_if(F.col("grad_norm") < 1e-4).cast("long").alias("vanishing_epochs"),
    )
    ev = events.groupBy("run_id").agg(
        F.count_if(F.col("event") == "spike").alias("spikes"),
        F.count_if(F.col("event") == "plateau").alias("plateaus"),
        F.count_if(F.col("event") == "divergence").alias("divergences"),
    )
    j = runs.join(ev, "run_id", "left").join(best.select("run_id", "best_loss_epoch", "verdict"), "run_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "run_id", "n_epochs",
        F.col("_last.train_loss").alias("final_train_loss"), F.col("_last.val_loss").alias("final_val_loss"),
        F.coalesce(F.col("spikes").cast("long"), zero).alias("spikes"),
        F.coalesce(F.col("plateaus").cast("long"), zero).alias("plateaus"),
        F.coalesce(F.col("divergences").cast("long"), zero).alias("divergences"),
        "exploding_epochs", "vanishing_epochs", "best_loss_epoch", "verdict",
    )
