"""Jobs over training step logs (``train_steps``) and tuning trials (``trials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glasswing.operators import history as HI
from glasswing.operators import tuning as TU
from glasswing.sources.tables import read_unique


def steps(spark: SparkSession, root: str) -> DataFrame:
    return read_unique(spark, root, "train_steps")


def history(spark: SparkSession, root: str) -> DataFrame:
    return HI.epoch_rollup(steps(spark, root))


def epoch_rollup(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root)


def training_curves(spark: SparkSession, root: str) -> DataFrame:
    return HI.training_curves(history(spark, root))


def training_events(spark: SparkSession, root: str) -> DataFrame:
    return HI.training_events(history(spark, root))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    return HI.best_epoch(history(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    h = history(spark, root).cache()
    return HI.run_summary(h, HI.training_events(h), HI.best_epoch(h))


def trial_summary(spark: SparkSession, root: str) -> DataFrame:
    return TU.trial_summary(read_unique(spark, root, "trials"))


def param_importance(spark: SparkSession, root: str) -> DataFrame:
    return TU.param_importance(read_unique(spark, root, "trials"))


# Reference SQL (DuckDB, tables as views under their names).

def _nan(c: str) -> str:
    # DuckDB may fold isnan() to false from Parquet column statistics, so test the text form.
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


_HISTORY = f"""
s AS (SELECT DISTINCT ON (run_id, rank, step) * FROM train_steps),
hist AS (
  SELECT run_id, epoch,
    sum(CASE WHEN phase = 'train' AND NOT {_nan('loss')} THEN loss * batch_size END)
      / sum(CASE WHEN phase = 'train' AND NOT {_nan('loss')} THEN batch_size END) AS train_loss,
    sum(CASE WHEN phase = 'train' AND correct IS NOT NULL THEN correct END)
      / sum(CASE WHEN phase = 'train' AND correct IS NOT NULL THEN batch_size END) AS train_acc,
    sum(CASE WHEN phase = 'val' AND NOT {_nan('loss')} THEN loss * batch_size END)
      / sum(CASE WHEN phase = 'val' AND NOT {_nan('loss')} THEN batch_size END) AS val_loss,
    sum(CASE WHEN phase = 'val' AND correct IS NOT NULL THEN correct END)
      / sum(CASE WHEN phase = 'val' AND correct IS NOT NULL THEN batch_size END) AS val_acc,
    sqrt(avg(CASE WHEN phase = 'train' AND grad_norm IS NOT NULL THEN grad_norm * grad_norm END)) AS grad_norm,
    max(CASE WHEN phase = 'train' THEN lr END) AS lr,
    count(*) FILTER (WHERE phase = 'train') AS train_batches,
    count(*) FILTER (WHERE {_nan('loss')}) AS nan_batches
  FROM s GROUP BY run_id, epoch)
"""

EPOCH_ROLLUP_SQL = f"WITH {_HISTORY} SELECT * FROM hist"

TRAINING_CURVES_SQL = f"""
WITH {_HISTORY}
SELECT run_id, epoch, train_loss, val_loss, train_loss - val_loss AS gap,
  CASE WHEN abs(train_loss - val_loss) <= 0.01 THEN 'flat' WHEN train_loss - val_loss < -0.01 THEN 'train_below_val'
       WHEN train_loss - val_loss > 0.01 THEN 'train_above_val' END AS direction,
  grad_norm,
  CASE WHEN grad_norm < 1e-4 THEN 'vanishing' WHEN grad_norm > 100 THEN 'exploding' WHEN grad_norm < 0.01 THEN 'small'
       WHEN grad_norm IS NOT NULL THEN 'normal' END AS grad_status,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS INTEGER) AS epoch_index,
  CAST(count(*) OVER (PARTITION BY run_id) AS INTEGER) AS n_epochs
FROM hist
"""

TRAINING_EVENTS_SQL = f"""
WITH {_HISTORY},
w AS (SELECT *, lag(train_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS pt,
             lag(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS pv,
             count(*) OVER f AS nrow, count(train_loss) OVER f AS nn,
             max(train_loss) OVER f - min(train_loss) OVER f AS rng
      FROM hist WINDOW f AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT run_id, epoch, 'spike' AS event, train_loss AS value FROM w WHERE train_loss > 1.5 * pt
UNION ALL SELECT run_id, epoch, 'plateau', train_loss FROM w WHERE nrow = 6 AND nn = 6 AND rng < 0.001
UNION ALL SELECT run_id, epoch, 'divergence', val_loss FROM w WHERE val_loss > 1.3 * pv AND train_loss < pt
"""

BEST_EPOCH_SQL = f"""
WITH {_HISTORY},
bl AS (SELECT run_id, arg_min(epoch, (val_loss, epoch)) AS e, min(val_loss) AS v FROM hist
       WHERE val_loss IS NOT NULL GROUP BY run_id),
ba AS (SELECT run_id, arg_min(epoch, (-val_acc, epoch)) AS e, max(val_acc) AS v FROM hist
       WHERE val_acc IS NOT NULL GROUP BY run_id),
last AS (SELECT run_id, arg_max(train_acc - val_acc, epoch) AS gap FROM hist GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM hist)
SELECT runs.run_id, bl.e AS best_loss_epoch, bl.v AS best_loss, ba.e AS best_acc_epoch, ba.v AS best_acc,
  last.gap AS final_gap,
  CASE WHEN last.gap > 0.15 THEN 'overfit' WHEN last.gap > 0.05 THEN 'mild' WHEN last.gap IS NOT NULL THEN 'healthy'
  END AS verdict
FROM runs LEFT JOIN bl USING (run_id) LEFT JOIN ba USING (run_id) LEFT JOIN last USING (run_id)
"""

TRIAL_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT ON (study_id, trial) study_id, trial, score FROM trials
           WHERE state = 'COMPLETE' AND score IS NOT NULL AND NOT {_nan('score')}),
w AS (SELECT *, max(score) OVER (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
             max(score) OVER (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             CAST(row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial) AS INTEGER) AS rank,
             avg(score) OVER (PARTITION BY study_id) AS study_mean, stddev_pop(score) OVER (PARTITION BY study_id) AS study_sd,
             min(score) OVER (PARTITION BY study_id) AS study_min, max(score) OVER (PARTITION BY study_id) AS study_max
      FROM t)
SELECT study_id, trial, score, best_so_far, prev IS NULL OR score > prev AS is_new_best, rank, rank <= 5 AS in_top5,
       study_mean, study_sd, study_min, study_max
FROM w
"""

RUN_SUMMARY_SQL = f"""
WITH {_HISTORY},
w AS (SELECT *, lag(train_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS pt,
             lag(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS pv,
             count(*) OVER f AS nrow, count(train_loss) OVER f AS nn,
             max(train_loss) OVER f - min(train_loss) OVER f AS rng
      FROM hist WINDOW f AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
ev AS (SELECT run_id, count(*) FILTER (WHERE train_loss > 1.5 * pt) AS spikes,
              count(*) FILTER (WHERE nrow = 6 AND nn = 6 AND rng < 0.001) AS plateaus,
              count(*) FILTER (WHERE val_loss > 1.3 * pv AND train_loss < pt) AS divergences FROM w GROUP BY run_id),
bl AS (SELECT run_id, arg_min(epoch, (val_loss, epoch)) AS e FROM hist WHERE val_loss IS NOT NULL GROUP BY run_id),
last AS (SELECT run_id, CAST(count(*) AS INTEGER) AS n_epochs, arg_max(train_loss, epoch) AS ftl,
                arg_max(val_loss, epoch) AS fvl, arg_max(train_acc - val_acc, epoch) AS gap,
                count(*) FILTER (WHERE grad_norm > 100) AS exploding_epochs,
                count(*) FILTER (WHERE grad_norm < 1e-4) AS vanishing_epochs FROM hist GROUP BY run_id)
SELECT last.run_id, n_epochs, ftl AS final_train_loss, fvl AS final_val_loss, spikes, plateaus, divergences,
  exploding_epochs, vanishing_epochs, bl.e AS best_loss_epoch,
  CASE WHEN gap > 0.15 THEN 'overfit' WHEN gap > 0.05 THEN 'mild' WHEN gap IS NOT NULL THEN 'healthy' END AS verdict
FROM last JOIN ev USING (run_id) LEFT JOIN bl USING (run_id)
"""

PARAM_IMPORTANCE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (study_id, trial) * FROM trials
           WHERE state = 'COMPLETE' AND score IS NOT NULL AND NOT {_nan('score')}),
e AS (SELECT study_id, trial, score, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value FROM t),
st AS (SELECT study_id, param, count(*) AS n_trials, avg(score) AS mean,
              bool_and(TRY_CAST(value AS DOUBLE) IS NOT NULL) AS all_num, count(DISTINCT value) AS nv
       FROM e GROUP BY study_id, param),
r AS (SELECT e.*, rank() OVER (PARTITION BY e.study_id, e.param ORDER BY TRY_CAST(e.value AS DOUBLE)) - 1 AS pos FROM e),
g AS (SELECT r.study_id, r.param, r.score, st.mean,
             CASE WHEN st.all_num AND st.nv > 4 THEN CAST(CAST(floor(r.pos * 4 / st.n_trials) AS BIGINT) AS VARCHAR)
                  ELSE r.value END AS grp
      FROM r JOIN st USING (study_id, param)),
gg AS (SELECT study_id, param, grp, count(*) AS n_g, avg(score) AS mean_g, any_value(mean) AS mean,
              sum(power(score - mean, 2)) AS ss FROM g GROUP BY ALL),
eta AS (SELECT study_id, param, sum(n_g * power(mean_g - mean, 2)) AS b, sum(ss) AS tot FROM gg GROUP BY ALL),
j AS (SELECT eta.study_id, eta.param, st.n_trials, CASE WHEN tot > 0 THEN b / tot ELSE 0 END AS eta
      FROM eta JOIN st USING (study_id, param) WHERE st.n_trials >= 2)
SELECT study_id, param, n_trials, eta,
  CASE WHEN sum(eta) OVER (PARTITION BY study_id) > 0 THEN eta / sum(eta) OVER (PARTITION BY study_id) END AS share
FROM j
"""
