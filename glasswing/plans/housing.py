"""Jobs over the tabular housing export: health checks, inference and preparation.

Every job takes ``(spark, root)`` where ``root`` holds ``housing.parquet``.
Rows that repeat a ``tract_id`` are re-sent copies and count once.  Rows
whose ``tract_id`` is divisible by 5 form the fixed test split used by the
jobs that need a train/test division; the seeded split is a separate job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glasswing.functions.columns import clean
from glasswing.operators import health, prepare
from glasswing.session import scratch_path
from glasswing.sources.tables import read_table, read_unique, table_path

KEY = "tract_id"
TARGET = "median_house_value"
FEATURES = [
    "longitude", "latitude", "housing_median_age", "total_rooms",
    "total_bedrooms", "population", "households", "median_income",
]
NUMERIC = FEATURES + [TARGET]
TEXT = ["ocean_proximity"]
# Column order of the export.
COLUMNS = [KEY] + FEATURES + ["ocean_proximity", TARGET]

SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("ocean_proximity", T.StringType()), T.StructField(TARGET, T.DoubleType())]
)


def is_test(key: str = KEY):
    return (F.col(key) % 5) == 0


def load(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct tract_id."""
    return read_unique(spark, root, "housing")


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root).where(~is_test())


# Health checks.

def missing_values(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    return health.missing_values(df, COLUMNS[1:], NUMERIC)


def target_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.target_summary(load(spark, root), TARGET)


def low_variance(spark: SparkSession, root: str) -> DataFrame:
    return health.low_variance(load(spark, root), FEATURES)


def correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return health.correlated_pairs(load(spark, root), FEATURES)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    return health.target_correlation(load(spark, root), FEATURES, TARGET)


def size_adequacy(spark: SparkSession, root: str) -> DataFrame:
    features = [c for c in COLUMNS if c not in (KEY, TARGET)]
    return health.size_adequacy(load(spark, root), len(features))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "housing")
    return health.duplicate_rows(df, [c for c in COLUMNS if c != KEY])


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return health.zscore_outliers(load(spark, root), FEATURES)


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    return health.feature_profile(load(spark, root), NUMERIC, TEXT)


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return health.histogram(load(spark, root), "median_income", 10)


def feature_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return health.feature_profile_approx(read_table(spark, root, "housing"), NUMERIC, TEXT)


# Inference.

def task_inference(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    return prepare.infer_task(prepare.column_stats(df, df.columns))


def categorical_detection(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    cols = [c for c in df.columns if c != KEY]
    return prepare.detect_categoricals(prepare.column_stats(df, cols))


def target_inference(spark: SparkSession, root: str) -> DataFrame:
    return prepare.infer_target(load(spark, root))


def numeric_view(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    return prepare.numeric_view(df, KEY, [c for c in df.columns if c != KEY])


# Preparation.

def seeded_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return prepare.sample_n(load(spark, root), KEY, n, seed).select(*COLUMNS)


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    return prepare.label_encode(read_table(spark, root, "housing"), "ocean_proximity")


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return prepare.seeded_split(load(spark, root).select(KEY), KEY, test_size, seed)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root).withColumn("split", F.when(is_test(), "test").otherwise("train"))
    return prepare.standardize(df, FEATURES, ~is_test(), [KEY, "split"])


def category_target_stats(spark: SparkSession, root: str) -> DataFrame:
    return prepare.category_target_stats(train_rows(spark, root), "ocean_proximity", TARGET)


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    train = df.where(~is_test())
    stats = prepare.category_target_stats(train, "ocean_proximity", TARGET)
    gmean = train.where(F.col("ocean_proximity").isNotNull() & clean(TARGET).isNotNull()).agg(
        F.avg(clean(TARGET)).alias("mean")
    )
    return prepare.target_encode(df, KEY, "ocean_proximity", stats, gmean)


def ordered_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    return prepare.ordered_target_encode(train_rows(spark, root), KEY, "ocean_proximity", TARGET)


def median_impute_approx(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-column approximate medians; the filled table is written to ``out``."""
    df = load(spark, root)
    fills = prepare.approx_medians(df, NUMERIC).cache()
    filled = prepare.fill_with(df, fills, NUMERIC)
    filled.write.mode("error").parquet(out or scratch_path(spark, "housing_filled"))
    return fills


def category() -> Column:
    """The coast category without outer white space and in upper case."""
    return F.upper(F.regexp_replace(F.col("ocean_proximity"), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))


def prepared_housing(spark: SparkSession, root: str) -> DataFrame:
    """Declared-schema read, copies dropped, exact median fills, ratio features."""
    raw = spark.read.schema(SCHEMA).parquet(table_path(root, "housing")).dropDuplicates([KEY])
    fills = prepare.exact_median_fills(raw, NUMERIC)
    filled = prepare.fill_with(raw, fills, NUMERIC)
    return filled.select(
        KEY, "longitude", "latitude", "housing_median_age", "households", "median_income",
        category().alias("ocean_proximity"),
        TARGET,
        F.try_divide("total_rooms", F.nullif(F.col("households"), F.lit(0.0))).alias("rooms_per_household"),
        F.try_divide("total_bedrooms", F.nullif(F.col("total_rooms"), F.lit(0.0))).alias("bedrooms_per_room"),
        F.try_divide("population", F.nullif(F.col("households"), F.lit(0.0))).alias("population_per_household"),
    )


def housing_prepare(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the prepared table and return it as read back from storage."""
    path = out or scratch_path(spark, "housing_prepared")
    prepared_housing(spark, root).write.mode("error").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

_DISTINCT = "h AS (SELECT DISTINCT ON (tract_id) * FROM housing)"


def _isnan(c: str) -> str:
    # DuckDB may fold isnan() to false from Parquet column statistics, so test the text form.
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _num(c: str) -> str:
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END"


MISSING_VALUES_SQL = f"""
WITH {_DISTINCT},
counts AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
      + (f" OR {_isnan(c)}" if c in NUMERIC else "") + ") AS n FROM h"
      for c in COLUMNS[1:])}
)
SELECT "column", n, 100.0 * n / (SELECT count(*) FROM h) AS pct,
       CASE WHEN 100.0 * n / (SELECT count(*) FROM h) > 30 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM counts WHERE n > 0
"""

TARGET_SUMMARY_SQL = f"""
WITH {_DISTINCT},
v AS (SELECT {_num(TARGET)} AS x FROM h WHERE {_num(TARGET)} IS NOT NULL),
m AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_pop(x) AS sd,
             median(x) AS med FROM v),
k AS (SELECT avg(power(x - (SELECT mean FROM m), 3)) AS m3 FROM v)
SELECT n, mn AS min, mx AS max, mean, sd, med AS median,
       m3 / (power(sd, 3) + 1e-9) AS skew,
       CASE WHEN abs(m3 / (power(sd, 3) + 1e-9)) > 2 THEN 'WARNING' ELSE 'OK' END AS severity
FROM m, k
"""

LOW_VARIANCE_SQL = f"""
WITH {_DISTINCT},
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", var_pop({_num(c)}) AS var FROM h" for c in FEATURES)})
SELECT "column", var,
       CASE WHEN var IS NULL THEN NULL WHEN var < 1e-10 THEN 'CRITICAL' WHEN var < 0.01 THEN 'WARNING'
            ELSE 'OK' END AS severity
FROM v
"""

CORRELATED_PAIRS_SQL = f"""
WITH {_DISTINCT},
p AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, corr({_num(a)}, {_num(b)}) AS r, "
    f"stddev_pop({_num(a)}) FILTER (WHERE {_num(b)} IS NOT NULL) AS sa, "
    f"stddev_pop({_num(b)}) FILTER (WHERE {_num(a)} IS NOT NULL) AS sb FROM h"
    for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:])})
SELECT a, b, r, CASE WHEN abs(r) > 0.95 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM p WHERE sa > 0 AND sb > 0 AND abs(r) > 0.85
"""

TARGET_CORRELATION_SQL = f"""
WITH {_DISTINCT},
p AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", corr({_num(c)}, {_num(TARGET)}) AS r, "
    f"stddev_pop({_num(c)}) FILTER (WHERE {_num(TARGET)} IS NOT NULL) AS sd FROM h"
    for c in FEATURES)})
SELECT "column", r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, "column") AS INTEGER) AS rank,
       abs(r) > 0.95 AS leak
FROM p WHERE sd >= 1e-10
"""

SIZE_ADEQUACY_SQL = f"""
WITH {_DISTINCT}, n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM h)
SELECT 'rows' AS measure, n AS value,
       CASE WHEN n < 100 THEN 'CRITICAL' WHEN n < 500 THEN 'WARNING' ELSE 'OK' END AS severity FROM n
UNION ALL
SELECT 'rows_per_feature', n / 9,
       CASE WHEN n / 9 < 5 THEN 'CRITICAL' WHEN n / 9 < 10 THEN 'NOTE' ELSE 'OK' END FROM n
"""

DUPLICATE_ROWS_SQL = f"""
WITH g AS (SELECT count(*) AS c FROM housing GROUP BY {", ".join(c for c in COLUMNS if c != KEY)}),
t AS (SELECT sum(c) AS n, count(*) AS d FROM g)
SELECT CAST(n AS BIGINT) AS n, CAST(n - d AS BIGINT) AS duplicates, 100.0 * (n - d) / n AS pct,
       CASE WHEN 100.0 * (n - d) / n > 10 THEN 'CRITICAL' WHEN n - d > 0 THEN 'WARNING' ELSE 'OK' END AS severity
FROM t
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH {_DISTINCT},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {_num(c)} AS x FROM h" for c in FEATURES)}),
s AS (SELECT "column", avg(x) AS m, stddev_pop(x) AS sd FROM l WHERE x IS NOT NULL GROUP BY "column")
SELECT l."column", count(*) FILTER (WHERE abs(x - m) / sd > 3.5) AS n, max(abs(x - m) / sd) AS max_z,
       CASE WHEN count(*) FILTER (WHERE abs(x - m) / sd > 3.5) > 0 THEN 'WARNING' ELSE 'OK' END AS severity
FROM l JOIN s USING ("column") WHERE x IS NOT NULL AND sd >= 1e-10 GROUP BY l."column"
"""

LABEL_ENCODING_SQL = """
SELECT ocean_proximity AS level, CAST(row_number() OVER (ORDER BY ocean_proximity) - 1 AS INTEGER) AS code,
       count(*) AS n
FROM housing WHERE ocean_proximity IS NOT NULL GROUP BY ocean_proximity
"""

STANDARDIZE_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT {", ".join(f"avg({_num(c)}) AS m_{c}, stddev_pop({_num(c)}) AS s_{c}" for c in FEATURES)}
      FROM h WHERE tract_id % 5 != 0)
SELECT tract_id, CASE WHEN tract_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       {", ".join(f"({_num(c)} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}" for c in FEATURES)}
FROM h, s
"""

CATEGORY_TARGET_STATS_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT ocean_proximity AS level, count(*) AS n, avg({TARGET}) AS mean FROM h
      WHERE tract_id % 5 != 0 AND ocean_proximity IS NOT NULL AND {_num(TARGET)} IS NOT NULL
      GROUP BY ocean_proximity)
SELECT level, n, mean, CAST(row_number() OVER (ORDER BY mean DESC, level) AS INTEGER) AS rank FROM s
"""

TARGET_ENCODING_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT * FROM h WHERE tract_id % 5 != 0 AND ocean_proximity IS NOT NULL AND {_num(TARGET)} IS NOT NULL),
s AS (SELECT ocean_proximity AS level, avg({TARGET}) AS mean FROM t GROUP BY ocean_proximity),
g AS (SELECT avg({TARGET}) AS gmean FROM t)
SELECT h.tract_id, h.ocean_proximity AS level, coalesce(s.mean, g.gmean) AS encoded, s.mean IS NULL AS unseen
FROM h LEFT JOIN s ON h.ocean_proximity = s.level, g
"""

ORDERED_TARGET_ENCODING_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT tract_id, ocean_proximity AS level, {TARGET} AS y FROM h
      WHERE tract_id % 5 != 0 AND {_num(TARGET)} IS NOT NULL),
p AS (SELECT avg(y) AS prior FROM t),
w AS (SELECT tract_id, level,
             count(*) OVER (PARTITION BY level ORDER BY tract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e,
             coalesce(sum(y) OVER (PARTITION BY level ORDER BY tract_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
      FROM t)
SELECT tract_id, level, CAST(e AS BIGINT) AS earlier, (s + prior) / (e + 1) AS encoded FROM w, p
"""

TASK_INFERENCE_SQL = f"""
WITH {_DISTINCT},
d AS (
  SELECT 'tract_id' AS "column", 'bigint' AS data_type, count(DISTINCT tract_id) AS n, 'integer' AS kind FROM h
  {"".join(f" UNION ALL SELECT '{c}', 'double', count(DISTINCT {_num(c)}), 'float' FROM h" for c in NUMERIC)}
  UNION ALL SELECT 'ocean_proximity', 'string', count(DISTINCT ocean_proximity), 'string' FROM h
)
SELECT "column", data_type, n AS n_distinct,
       CASE WHEN n <= 20 AND kind IN ('integer', 'string') THEN 'classification' ELSE 'regression' END AS task
FROM d
"""

VALUE_HISTOGRAM_SQL = f"""
WITH {_DISTINCT},
v AS (SELECT median_income AS x FROM h WHERE {_num("median_income")} IS NOT NULL
      AND NOT isinf(median_income)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS INTEGER), 9) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lo,
       CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * (hi - lo) / 10 END AS hi, coalesce(n, 0) AS n
FROM range(10) t(i) CROSS JOIN r LEFT JOIN c ON c.bin = t.i
"""

FEATURE_PROFILE_SQL = f"""
WITH {_DISTINCT}
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg(CASE WHEN NOT isinf({_num(c)}) THEN {_num(c)} END) AS mean, "
    f"stddev_pop(CASE WHEN NOT isinf({_num(c)}) THEN {_num(c)} END) AS sd, "
    f"min(CASE WHEN NOT isinf({_num(c)}) THEN {_num(c)} END) AS min, "
    f"max(CASE WHEN NOT isinf({_num(c)}) THEN {_num(c)} END) AS max, "
    f"count(*) FILTER (WHERE {_num(c)} IS NULL) AS n_missing, count(DISTINCT {_num(c)}) AS n_distinct FROM h"
    for c in NUMERIC)}
UNION ALL SELECT 'ocean_proximity', NULL, NULL, NULL, NULL, count(*) FILTER (WHERE ocean_proximity IS NULL),
  count(DISTINCT ocean_proximity) FROM h
"""

CATEGORICAL_DETECTION_SQL = f"""
WITH {_DISTINCT}, n AS (SELECT count(*) AS n_rows FROM h),
d AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS \"column\", count(DISTINCT {_num(c)}) AS nd, "
      f"coalesce(bool_and({_num(c)} = floor({_num(c)})), true) AS whole, "
      f"coalesce(bool_and({_num(c)} IN (0, 1)), true) AS is01, 'float' AS kind FROM h" for c in NUMERIC)}
  UNION ALL SELECT 'ocean_proximity', count(DISTINCT ocean_proximity), true, true, 'string' FROM h)
SELECT "column", nd AS n_distinct,
  CASE WHEN kind = 'string' THEN 'string'
       WHEN kind = 'float' AND whole AND NOT is01 AND nd <= 20 AND nd / n_rows <= 0.05 THEN 'whole_floats' END
    IS NOT NULL AS is_categorical,
  CASE WHEN kind = 'string' THEN 'string'
       WHEN kind = 'float' AND whole AND NOT is01 AND nd <= 20 AND nd / n_rows <= 0.05 THEN 'whole_floats' END AS reason
FROM d, n
"""

NUMERIC_VIEW_SQL = f"""
WITH {_DISTINCT}
SELECT tract_id, {", ".join(f"{_num(c)} AS {c}" for c in NUMERIC)} FROM h
"""

# The white space that the prepared table trims, as DuckDB (RE2) spells it.
_SPACE = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Each tract's category as the table ``c``, for statements that have the distinct tracts as ``h``.
CATEGORIES = f"c AS (SELECT tract_id, upper(regexp_replace(ocean_proximity, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS category FROM h)"

HOUSING_PREPARE_SQL = f"""
WITH {_DISTINCT},
med AS (SELECT {", ".join(f"median({_num(c)}) AS m_{c}" for c in NUMERIC)} FROM h),
f AS (SELECT tract_id, {", ".join(f"coalesce({_num(c)}, m_{c}) AS {c}" for c in NUMERIC)}, ocean_proximity FROM h, med)
SELECT tract_id, longitude, latitude, housing_median_age, households, median_income,
  upper(regexp_replace(ocean_proximity, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS ocean_proximity,
  {TARGET},
  CASE WHEN households <> 0 THEN total_rooms / households END AS rooms_per_household,
  CASE WHEN total_rooms <> 0 THEN total_bedrooms / total_rooms END AS bedrooms_per_room,
  CASE WHEN households <> 0 THEN population / households END AS population_per_household
FROM f
"""
