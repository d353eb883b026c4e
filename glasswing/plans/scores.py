"""Jobs over logged model outputs (``scores``): probabilities, per-row outcomes,
metrics, calibration, regimes and the clean scored table.

A re-sent output repeats its ``score_id``; every job reads one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glasswing.operators import evaluate as E
from glasswing.plans import housing
from glasswing.session import scratch_path
from glasswing.sources.tables import read_unique


def load(spark: SparkSession, root: str, where=None) -> DataFrame:
    return read_unique(spark, root, "scores", where)


def _labelled_classification():
    return (F.col("task") == "classification") & F.col("label").isNotNull() & F.col("logits").isNotNull()


def _cls(spark, root):
    return E.classified(load(spark, root, _labelled_classification()))


def logit_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return E.logit_probabilities(load(spark, root, (F.col("task") == "classification") & F.col("logits").isNotNull()))


def accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.accuracy_summary(_cls(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_matrix(_cls(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return E.class_report(_cls(spark, root))


def worst_classes(spark: SparkSession, root: str) -> DataFrame:
    return E.worst_classes(_cls(spark, root))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    return E.calibration_bins(_cls(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.regression_metrics(load(spark, root, (F.col("task") == "regression") & F.col("label").isNotNull()))


def _regimes(spark, root):
    df = load(spark, root)
    return E.fit_regime(E.split_scores(df, E.classified(df)))


def fit_regime(spark: SparkSession, root: str) -> DataFrame:
    return _regimes(spark, root).select("model_id", "train", "test", "gap", "regime")


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    cls = E.classified(df)
    return E.model_leaderboard(E.fit_regime(E.split_scores(df, cls)), E.calibration_bins(cls))


def prediction_detail(spark: SparkSession, root: str) -> DataFrame:
    return E.prediction_detail(load(spark, root, F.col("label").isNotNull()))


def top_classes(spark: SparkSession, root: str) -> DataFrame:
    return E.top_classes(load(spark, root, (F.col("task") == "classification") & F.col("logits").isNotNull()))


def confidence_margins(spark: SparkSession, root: str) -> DataFrame:
    return E.confidence_margins(load(spark, root, (F.col("task") == "classification") & F.col("logits").isNotNull()))


def hard_examples(spark: SparkSession, root: str) -> DataFrame:
    return E.hard_examples(load(spark, root, F.col("label").isNotNull()))


def scored_table_build(spark: SparkSession, root: str, out: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Write the clean scored table and a quarantine of unusable rows with a reason."""
    good, bad = E.split_good_bad(load(spark, root))
    out = out or scratch_path(spark, "scored")
    quarantine = quarantine or scratch_path(spark, "scored_quarantine")
    bad.write.mode("error").parquet(quarantine)
    good.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def error_slices(spark: SparkSession, root: str) -> DataFrame:
    """Where regression models fail: their error on each coast category against their overall error."""
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    rows = load(spark, root, (F.col("task") == "regression") & number("label") & number("prediction"))
    slices = housing.load(spark, root).select(F.col(housing.KEY).alias("sample_id"), housing.category().alias("slice"))
    off = F.col("label") - F.col("prediction")
    found = rows.join(slices, "sample_id", "left").groupBy("model_id", "split", F.coalesce("slice", F.lit("unknown")).alias("slice")).agg(
        F.count("*").alias("n"), F.sum(F.abs(off)).alias("total"), F.avg(off).alias("mean_residual"))
    # At most one row per model, split and category from here on.
    w = Window.partitionBy("model_id", "split")
    mae, overall = F.col("total") / F.col("n"), F.sum("total").over(w) / F.sum("n").over(w)
    return found.select("model_id", "split", "slice", "n", mae.alias("mae"), "mean_residual", F.when(overall != 0, mae / overall).alias("relative"))


def fit_causes(spark: SparkSession, root: str, settings: DataFrame | None = None) -> DataFrame:
    """Likely causes of each model's regime from its scores, row counts and settings.

    Settings of exported trees are read from their nodes.  ``settings`` holds what the
    caller knows, one row per ``model_id``, and takes their place for those models."""
    from glasswing.operators.causes import fit_causes as explained
    from glasswing.plans import trees

    df = load(spark, root)
    regimes = E.fit_regime(E.split_scores(df, E.classified(df)))
    counts = df.groupBy("model_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    known = trees.model_settings(spark, root)
    if settings is not None:
        known = known.join(settings, "model_id", "left_anti").unionByName(settings, allowMissingColumns=True)
    return explained(regimes, counts, known)


# Reference SQL (DuckDB, tables as views under their names).

ERROR_SLICES_SQL = f"""
WITH h AS (SELECT DISTINCT ON (tract_id) * FROM housing), {housing.CATEGORIES},
s AS (SELECT DISTINCT ON (score_id) * FROM scores),
r AS (SELECT s.model_id, s.split, coalesce(c.category, 'unknown') AS slice, label - prediction AS gap
      FROM s LEFT JOIN c ON c.tract_id = s.sample_id
      WHERE task = 'regression' AND CAST(label AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(prediction AS VARCHAR) NOT IN ('nan', '-nan')),
a AS (SELECT model_id, split, avg(abs(gap)) AS overall FROM r GROUP BY ALL)
SELECT r.model_id, r.split, slice, count(*) AS n, avg(abs(gap)) AS mae, avg(gap) AS mean_residual,
       CASE WHEN any_value(overall) <> 0 THEN avg(abs(gap)) / any_value(overall) END AS relative
FROM r JOIN a ON a.model_id = r.model_id AND a.split = r.split GROUP BY r.model_id, r.split, slice
"""

REGRESSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM scores),
r AS (SELECT model_id, split, count(*) AS n, avg(power(label - prediction, 2)) AS mse,
             avg(abs(label - prediction)) AS mae, sum(power(label - prediction, 2)) AS ssr,
             var_pop(label) * count(*) AS sst
      FROM s WHERE task = 'regression' AND label IS NOT NULL GROUP BY model_id, split)
SELECT model_id, split, n, mse, sqrt(mse) AS rmse, mae, CASE WHEN sst > 0 THEN 1 - ssr / sst END AS r2 FROM r
"""

PREDICTION_DETAIL_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM scores WHERE label IS NOT NULL)
SELECT score_id, model_id, split,
  CASE WHEN task = 'classification' THEN prediction = label END AS correct,
  CASE WHEN task <> 'classification' THEN label - prediction END AS residual,
  CASE WHEN task <> 'classification' THEN abs(label - prediction) END AS abs_error,
  CASE WHEN task <> 'classification' AND label <> 0 THEN 100 * abs((label - prediction) / label) END AS pct_error
FROM s
"""

_PROBS = """
s AS (SELECT DISTINCT ON (score_id) * FROM scores),
c AS (SELECT score_id, model_id, split, label,
        CASE WHEN len(logits) = 1
             THEN [1 - 1 / (1 + exp(-greatest(least(logits[1], 500), -500))),
                   1 / (1 + exp(-greatest(least(logits[1], 500), -500)))]
             ELSE list_transform(logits, lambda z: exp(z - list_max(logits)) / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))
        END AS probs
      FROM s WHERE task = 'classification' AND logits IS NOT NULL AND len(logits) > 0
        AND len(list_filter(logits, lambda z: CAST(z AS VARCHAR) IN ('nan', '-nan') OR z IS NULL)) = 0),
p AS (SELECT *, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted FROM c)
"""

CALIBRATION_BINS_SQL = f"""
WITH {_PROBS},
b AS (SELECT model_id, split, list_max(probs) AS conf, predicted = label AS ok,
             CAST(least(floor(list_max(probs) * 10), 9) AS INTEGER) AS bin FROM p WHERE label IS NOT NULL)
SELECT model_id, split, bin, count(*) AS n, avg(conf) AS confidence, avg(CAST(ok AS DOUBLE)) AS accuracy,
  abs(avg(conf) - avg(CAST(ok AS DOUBLE))) AS gap,
  CASE WHEN abs(avg(conf) - avg(CAST(ok AS DOUBLE))) < 0.1 THEN 'ok'
       WHEN abs(avg(conf) - avg(CAST(ok AS DOUBLE))) < 0.2 THEN 'warning' ELSE 'severe' END AS flag
FROM b GROUP BY model_id, split, bin
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_PROBS},
l AS (SELECT model_id, split, CAST(label AS INTEGER) AS label, predicted FROM p WHERE label IS NOT NULL),
cls AS (SELECT model_id, split, label AS c FROM l UNION SELECT model_id, split, predicted FROM l),
n AS (SELECT model_id, split, label, predicted, count(*) AS n FROM l GROUP BY ALL)
SELECT a.model_id, a.split, a.c AS label, b.c AS predicted, coalesce(n.n, 0) AS n
FROM cls a JOIN cls b USING (model_id, split)
LEFT JOIN n ON n.model_id = a.model_id AND n.split = a.split AND n.label = a.c AND n.predicted = b.c
"""

CONFIDENCE_MARGINS_SQL = f"""
WITH {_PROBS}
SELECT score_id, model_id,
  list_sort(probs, 'DESC')[1] - coalesce(list_sort(probs, 'DESC')[2], 0) AS margin,
  CASE WHEN list_sort(probs, 'DESC')[1] - coalesce(list_sort(probs, 'DESC')[2], 0) > 0.5 THEN 'HIGH'
       WHEN list_sort(probs, 'DESC')[1] - coalesce(list_sort(probs, 'DESC')[2], 0) > 0.2 THEN 'MEDIUM'
       ELSE 'LOW' END AS level
FROM p
"""

ACCURACY_SUMMARY_SQL = f"""
WITH {_PROBS},
l AS (SELECT *, CAST(label AS INTEGER) AS li, probs[CAST(label AS INTEGER) + 1] AS pl FROM p WHERE label IS NOT NULL),
r AS (SELECT model_id, split, li, predicted, len(probs) AS nc,
        pl IS NOT NULL AND li >= 0 AND len(list_filter(list_zip(probs, range(len(probs))),
          lambda e: e[1] > pl OR (e[1] = pl AND e[2] < li))) < 5 AS in5
      FROM l)
SELECT model_id, split, count(*) AS n, CAST(max(nc) AS INTEGER) AS n_classes,
  avg(CAST(predicted = li AS DOUBLE)) AS accuracy,
  CASE WHEN max(nc) >= 5 THEN avg(CAST(in5 AS DOUBLE)) END AS top5_accuracy
FROM r GROUP BY model_id, split
"""

CLASS_REPORT_SQL = f"""
WITH {_PROBS},
l AS (SELECT model_id, split, CAST(label AS INTEGER) AS label, predicted FROM p WHERE label IS NOT NULL),
cls AS (SELECT model_id, split, label AS c FROM l UNION SELECT model_id, split, predicted FROM l),
m AS (SELECT cls.model_id, cls.split, cls.c,
        count(*) FILTER (WHERE l.label = cls.c AND l.predicted = cls.c) AS tp,
        count(*) FILTER (WHERE l.predicted = cls.c) AS np,
        count(*) FILTER (WHERE l.label = cls.c) AS support
      FROM cls JOIN l USING (model_id, split) GROUP BY cls.model_id, cls.split, cls.c),
f AS (SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM m),
g AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM f)
SELECT model_id, split, CAST(c AS VARCHAR) AS class, precision, recall, f1, support FROM g
UNION ALL
SELECT model_id, split, 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM g GROUP BY model_id, split
UNION ALL
SELECT model_id, split, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM g GROUP BY model_id, split
"""

WORST_CLASSES_SQL = f"""
WITH {_PROBS},
l AS (SELECT model_id, split, CAST(label AS INTEGER) AS label, predicted FROM p WHERE label IS NOT NULL AND split = 'test'),
cls AS (SELECT model_id, label AS c FROM l UNION SELECT model_id, predicted FROM l),
m AS (SELECT cls.model_id, cls.c,
        count(*) FILTER (WHERE l.label = cls.c AND l.predicted = cls.c) AS tp,
        count(*) FILTER (WHERE l.predicted = cls.c) AS np,
        count(*) FILTER (WHERE l.label = cls.c) AS support
      FROM cls JOIN l USING (model_id) GROUP BY cls.model_id, cls.c),
f AS (SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS pr, CASE WHEN support > 0 THEN tp / support ELSE 0 END AS re FROM m),
g AS (SELECT model_id, c, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM f),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_id ORDER BY f1, c) AS INTEGER) AS rank FROM g)
SELECT model_id, rank, c AS class, f1,
  CASE WHEN f1 < 0.5 THEN 'severe' WHEN f1 < 0.75 THEN 'warning' ELSE 'ok' END AS flag
FROM r WHERE rank <= 5
"""

_SPLIT_SCORES = f"""
{_PROBS},
acc AS (SELECT model_id, split, avg(CAST(predicted = CAST(label AS INTEGER) AS DOUBLE)) AS score
        FROM p WHERE label IS NOT NULL GROUP BY model_id, split),
reg AS (SELECT model_id, split, CASE WHEN var_pop(label) * count(*) > 0
          THEN 1 - sum(power(label - prediction, 2)) / (var_pop(label) * count(*)) END AS score
        FROM s WHERE task = 'regression' AND label IS NOT NULL GROUP BY model_id, split),
sc AS (SELECT * FROM acc UNION ALL SELECT * FROM reg),
w AS (SELECT model_id, max(score) FILTER (WHERE split = 'train') AS train, max(score) FILTER (WHERE split = 'test') AS test,
             count(*) FILTER (WHERE split = 'train') AS ntr, count(*) FILTER (WHERE split = 'test') AS nte
      FROM sc GROUP BY model_id)
"""

FIT_REGIME_SQL = f"""
WITH {_SPLIT_SCORES}
SELECT model_id, train, test, train - test AS gap,
  CASE WHEN model_id LIKE 'tab-%' OR model_id LIKE 'reg-%' THEN
    CASE WHEN train < 0.6 AND test < 0.6 THEN 'underfit' WHEN abs(train - test) > 0.15 THEN 'overfit'
         WHEN abs(train - test) > 0.05 THEN 'mild' WHEN train - test < -0.02 THEN 'suspicious' ELSE 'healthy' END
  ELSE
    CASE WHEN train - test > 0.15 THEN 'overfit' WHEN train - test > 0.05 THEN 'mild'
         WHEN train < 0.6 AND test < 0.6 THEN 'underfit' ELSE 'healthy' END
  END AS regime
FROM w WHERE ntr > 0 AND nte > 0
"""

LOGIT_PROBABILITIES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM scores WHERE task = 'classification' AND logits IS NOT NULL),
c AS (SELECT score_id, model_id,
        CASE WHEN len(logits) = 0 OR len(list_filter(logits, lambda z: CAST(z AS VARCHAR) IN ('nan', '-nan') OR z IS NULL)) > 0
             THEN NULL
             WHEN len(logits) = 1
             THEN [1 - 1 / (1 + exp(-greatest(least(logits[1], 500), -500))),
                   1 / (1 + exp(-greatest(least(logits[1], 500), -500)))]
             ELSE list_transform(logits, lambda z: exp(z - list_max(logits)) / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))
        END AS probs
      FROM s)
SELECT score_id, model_id, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted FROM c
"""

HARD_EXAMPLES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM scores WHERE label IS NOT NULL),
ok AS (SELECT * FROM s WHERE task <> 'classification' OR (logits IS NOT NULL AND len(logits) > 0
        AND len(list_filter(logits, lambda z: CAST(z AS VARCHAR) IN ('nan', '-nan') OR z IS NULL)) = 0)),
z AS (SELECT *, CASE WHEN len(logits) = 1 THEN [0.0, logits[1]] ELSE logits END AS zz FROM ok),
l AS (SELECT score_id, model_id, split,
        CASE WHEN task = 'classification'
             THEN list_max(zz) + ln(list_sum(list_transform(zz, lambda v: exp(v - list_max(zz))))) - zz[CAST(label AS INTEGER) + 1]
             ELSE power(label - prediction, 2) END AS loss
      FROM z),
m AS (SELECT *, avg(loss) OVER (PARTITION BY model_id, split) AS mean_loss FROM l)
SELECT score_id, model_id, split, loss, mean_loss, loss > 2 * mean_loss AS is_hard FROM m
"""

MODEL_LEADERBOARD_SQL = f"""
WITH {_SPLIT_SCORES},
rg AS (SELECT model_id, train, test, train - test AS gap,
  CASE WHEN model_id LIKE 'tab-%' OR model_id LIKE 'reg-%' THEN
    CASE WHEN train < 0.6 AND test < 0.6 THEN 'underfit' WHEN abs(train - test) > 0.15 THEN 'overfit'
         WHEN abs(train - test) > 0.05 THEN 'mild' WHEN train - test < -0.02 THEN 'suspicious' ELSE 'healthy' END
  ELSE
    CASE WHEN train - test > 0.15 THEN 'overfit' WHEN train - test > 0.05 THEN 'mild'
         WHEN train < 0.6 AND test < 0.6 THEN 'underfit' ELSE 'healthy' END
  END AS regime
  FROM w WHERE ntr > 0 AND nte > 0),
metric AS (SELECT DISTINCT model_id, CASE WHEN task = 'classification' THEN 'accuracy' ELSE 'r2' END AS metric FROM s),
b AS (SELECT model_id, list_max(probs) AS conf, CAST(predicted = CAST(label AS INTEGER) AS DOUBLE) AS ok,
             CAST(least(floor(list_max(probs) * 10), 9) AS INTEGER) AS bin FROM p WHERE label IS NOT NULL AND split = 'test'),
bins AS (SELECT model_id, bin, count(*) AS n, abs(avg(conf) - avg(ok)) AS gap FROM b GROUP BY ALL),
ece AS (SELECT model_id, sum(n * gap) / sum(n) AS ece FROM bins GROUP BY model_id)
SELECT rg.model_id, metric.metric, train AS train_score, test AS test_score, regime,
  CASE WHEN metric.metric = 'accuracy' THEN ece.ece END AS ece,
  CAST(row_number() OVER (PARTITION BY metric.metric ORDER BY test DESC, rg.model_id) AS INTEGER) AS rank
FROM rg JOIN metric USING (model_id) LEFT JOIN ece USING (model_id)
"""
