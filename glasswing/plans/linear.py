"""Jobs that explain the exported linear models (``model_weights``) on housing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glasswing.operators import linear as L
from glasswing.plans import housing as H
from glasswing.sources.tables import read_table

REGRESSION = "reg-linear-d"
SVM = "tab-svm-2c"


def models(spark: SparkSession, root: str) -> dict[str, L.LinearModel]:
    return L.load_linear(read_table(spark, root, "model_weights"))


def linear_contributions(spark: SparkSession, root: str) -> DataFrame:
    return L.contributions(H.load(spark, root), models(spark, root), H.KEY)


def linear_contributions_standardized(spark: SparkSession, root: str) -> DataFrame:
    """What each feature adds to the output of models that were trained on standardised features."""
    return L.standardized_contributions(H.load(spark, root), read_table(spark, root, "scaled_weights"), H.KEY)


def linear_impact(spark: SparkSession, root: str) -> DataFrame:
    return L.impact(H.load(spark, root), read_table(spark, root, "model_weights"))


def loss_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return L.loss_sensitivity(H.load(spark, root), models(spark, root)[REGRESSION], H.TARGET)


def svm_margins(spark: SparkSession, root: str) -> DataFrame:
    return L.svm_margins(H.load(spark, root), models(spark, root)[SVM], H.KEY)


# Reference SQL (DuckDB, tables as views under their names).

def _num(c: str) -> str:
    # DuckDB may fold isnan() to false from Parquet column statistics, so test the text form.
    return f"(CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END)"


_W = """
w AS (SELECT DISTINCT ON (model_id, class_index, feature) * FROM model_weights),
h AS (SELECT DISTINCT ON (tract_id) * FROM housing)
"""

LINEAR_CONTRIBUTIONS_STANDARDIZED_SQL = f"""
WITH h AS (SELECT DISTINCT ON (tract_id) * FROM housing),
w AS (SELECT DISTINCT ON (model_id, class_index, feature) * FROM scaled_weights),
l AS (SELECT h.tract_id, w.model_id, w.class_index, w.feature,
        {_num("w.weight")} * (CASE w.feature {" ".join(f"WHEN '{f}' THEN {_num('h.' + f)}" for f in H.FEATURES)} END - {_num("w.mean")})
        / CASE WHEN w.sd = 0 THEN 1 ELSE {_num("w.sd")} END AS contribution
      FROM h, w WHERE w.feature <> '(intercept)'),
r AS (SELECT l.*, CASE WHEN count(contribution) OVER m = count(*) OVER m THEN sum(contribution) OVER m END + b.weight AS raw
      FROM l LEFT JOIN w b ON b.feature = '(intercept)' AND b.model_id = l.model_id AND b.class_index = l.class_index
      WINDOW m AS (PARTITION BY l.tract_id, l.model_id, l.class_index)),
c AS (SELECT tract_id, model_id, class_index, any_value(raw) AS raw FROM r GROUP BY ALL),
t AS (SELECT tract_id, model_id, CASE WHEN count(raw) = count(*) THEN max(raw) END AS top FROM c GROUP BY ALL),
d AS (SELECT c.tract_id, c.model_id, any_value(top) AS top, sum(exp(raw - top)) AS total
      FROM c JOIN t ON c.tract_id = t.tract_id AND c.model_id = t.model_id GROUP BY ALL)
SELECT r.tract_id, r.model_id, r.class_index, r.feature, r.contribution, r.raw,
  CASE r.model_id WHEN 'tab-logit-s' THEN 1 / (1 + exp(-r.raw)) WHEN 'tab-softmax-s' THEN exp(r.raw - d.top) / d.total END AS prob
FROM r JOIN d ON d.tract_id = r.tract_id AND d.model_id = r.model_id
"""

SVM_MARGINS_SQL = f"""
WITH {_W},
sv AS (SELECT * FROM w WHERE model_id = '{SVM}'),
l AS (SELECT h.tract_id, sv.feature, sv.weight * CASE sv.feature
        {" ".join(f"WHEN '{f}' THEN {_num('h.' + f)}" for f in H.FEATURES)} END AS c
      FROM h, sv WHERE sv.feature <> '(intercept)'),
s AS (SELECT tract_id, CASE WHEN count(c) = count(*) THEN sum(c) END AS s FROM l GROUP BY tract_id),
b AS (SELECT weight AS b FROM sv WHERE feature = '(intercept)'),
n AS (SELECT 2 / sqrt(sum(weight * weight)) AS mw FROM sv WHERE feature <> '(intercept)')
SELECT tract_id, s + b AS score, CASE WHEN s + b >= 0 THEN 1 WHEN s + b < 0 THEN -1 END AS side,
       abs(s + b) <= 1 AS in_margin, mw AS margin_width
FROM s, b, n
"""

LINEAR_IMPACT_SQL = f"""
WITH {_W},
sd AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, stddev_pop({_num(f)}) AS sd FROM h" for f in H.FEATURES)}),
i AS (SELECT w.model_id, w.class_index, w.feature, w.weight, abs(w.weight) * sd.sd AS impact
      FROM w JOIN sd USING (feature) WHERE w.feature <> '(intercept)')
SELECT model_id, class_index, feature, weight, impact,
  CASE WHEN sum(impact) OVER (PARTITION BY model_id, class_index) <> 0
       THEN impact / sum(impact) OVER (PARTITION BY model_id, class_index) END AS share,
  CASE WHEN weight > 0 THEN 'positive' WHEN weight < 0 THEN 'negative' ELSE 'zero' END AS direction,
  abs(weight) < 1e-6 AS near_zero
FROM i
"""

LINEAR_CONTRIBUTIONS_SQL = f"""
WITH {_W},
long AS ({" UNION ALL ".join(f"SELECT tract_id, '{f}' AS feature, {_num(f)} AS x FROM h" for f in H.FEATURES)}),
c AS (SELECT long.tract_id, w.model_id, w.class_index, w.feature, w.weight * long.x AS contribution
      FROM long JOIN w ON w.feature = long.feature),
b AS (SELECT model_id, class_index, weight AS b FROM w WHERE feature = '(intercept)'),
r AS (SELECT tract_id, model_id, class_index,
             CASE WHEN count(contribution) = count(*) THEN sum(contribution) END + any_value(b.b) AS raw
      FROM c JOIN b USING (model_id, class_index) GROUP BY tract_id, model_id, class_index),
mx AS (SELECT *, max(raw) OVER k AS m, count(raw) OVER k AS nr, count(*) OVER k AS nt
       FROM r WINDOW k AS (PARTITION BY tract_id, model_id)),
p AS (SELECT *, CASE WHEN model_id IN ('tab-logit-2c', 'tab-svm-2c') THEN 1 / (1 + exp(-raw))
                     WHEN model_id = 'tab-softmax-3c' AND nr = nt
                     THEN exp(raw - m) / sum(exp(raw - m)) OVER (PARTITION BY tract_id, model_id)
                END AS prob
      FROM mx)
SELECT c.tract_id, c.model_id, c.class_index, c.feature, c.contribution, p.raw, p.prob
FROM c JOIN p USING (tract_id, model_id, class_index)
"""

LOSS_SENSITIVITY_SQL = f"""
WITH {_W},
rw AS (SELECT * FROM w WHERE model_id = '{REGRESSION}'),
ok AS (SELECT * FROM h WHERE {" AND ".join(f"{_num(f)} IS NOT NULL" for f in H.FEATURES + [H.TARGET])}),
long AS ({" UNION ALL ".join(f"SELECT tract_id, '{f}' AS feature, {f} AS x FROM ok" for f in H.FEATURES)}),
pred AS (SELECT long.tract_id, sum(rw.weight * long.x) + (SELECT weight FROM rw WHERE feature = '(intercept)') AS p
         FROM long JOIN rw USING (feature) GROUP BY long.tract_id),
y AS (SELECT ok.tract_id, ok.{H.TARGET} AS y, pred.p FROM ok JOIN pred USING (tract_id))
SELECT long.feature, avg(power(y.y - (y.p - 0.1 * rw.weight * long.x), 2)) AS loss_lo,
       avg(power(y.y - (y.p + 0.1 * rw.weight * long.x), 2)) AS loss_hi,
       abs(avg(power(y.y - (y.p + 0.1 * rw.weight * long.x), 2)) - avg(power(y.y - (y.p - 0.1 * rw.weight * long.x), 2))) AS sensitivity
FROM long JOIN y USING (tract_id) JOIN rw USING (feature) GROUP BY long.feature
"""
