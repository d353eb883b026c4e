"""Jobs over the decoded image folder (``images``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasswing.operators import health
from glasswing.operators import images as IM
from glasswing.session import scratch_path
from glasswing.sources.tables import read_unique


def raw(spark: SparkSession, root: str) -> DataFrame:
    return read_unique(spark, root, "images")


def chw(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root)
    return IM.to_chw(df, IM.class_index(df))


def image_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the channel-first image table and return it as read back."""
    path = out or scratch_path(spark, "images")
    chw(spark, root).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return health.class_balance(raw(spark, root), "class_name")


def image_shapes(spark: SparkSession, root: str) -> DataFrame:
    return IM.shapes(chw(spark, root))


def pixel_range(spark: SparkSession, root: str) -> DataFrame:
    return IM.pixel_range(raw(spark, root))


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    return IM.channel_stats(chw(spark, root))


def intensity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return IM.intensity_histogram(chw(spark, root))


def image_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return IM.near_duplicates(chw(spark, root))


def normalize_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or scratch_path(spark, "images_normalized")
    IM.normalize(chw(spark, root)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def augment_images(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return IM.augment(chw(spark, root), seed=seed)


# Reference SQL (DuckDB, tables as views under their names).

CLASS_BALANCE_SQL = """
WITH c AS (SELECT class_name, count(*) AS n FROM images GROUP BY class_name),
t AS (SELECT sum(n) AS total, CAST(max(n) AS DOUBLE) / min(n) AS ratio FROM c)
SELECT class_name, n, n / total AS share, ratio,
  CASE WHEN ratio > 10 THEN 'CRITICAL' WHEN ratio > 3 THEN 'WARNING' ELSE 'OK' END AS severity
FROM c, t
"""

PIXEL_RANGE_SQL = """
WITH v AS (SELECT CAST(unnest(pixels) AS DOUBLE) AS x FROM images),
m AS (SELECT min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_pop(x) AS sd FROM v),
k AS (SELECT *, CASE WHEN mn >= 0 AND mx <= 1.01 THEN 'unit'
                     WHEN mn >= -2.5 AND mx <= 2.5 AND abs(mean) < 0.5 THEN 'standardised'
                     WHEN mn >= 0 AND mx <= 255 THEN 'raw' ELSE 'unusual' END AS verdict FROM m)
SELECT mn AS min, mx AS max, mean, sd, verdict, verdict IN ('raw', 'unusual') AS warn FROM k
"""

IMAGE_SHAPES_SQL = """
WITH l AS (SELECT CASE WHEN len(shape) = 2 THEN 'grey'
                       WHEN shape[1] IN (1, 3, 4) AND shape[1] < shape[2] THEN 'chw'
                       WHEN shape[3] IN (1, 3, 4) THEN 'hwc' ELSE 'chw' END AS layout, shape FROM images),
d AS (SELECT layout,
        CASE layout WHEN 'grey' THEN 1 WHEN 'chw' THEN shape[1] ELSE shape[3] END AS channels,
        CASE layout WHEN 'grey' THEN shape[1] WHEN 'chw' THEN shape[2] ELSE shape[1] END AS height,
        CASE layout WHEN 'grey' THEN shape[2] WHEN 'chw' THEN shape[3] ELSE shape[2] END AS width FROM l)
SELECT layout, CAST(channels AS INTEGER) AS channels, CAST(height AS INTEGER) AS height, CAST(width AS INTEGER) AS width,
  count(*) AS n, CAST(width AS DOUBLE) / height AS aspect, height <> width AS non_square, height < 32 OR width < 32 AS small
FROM d GROUP BY ALL
"""

IMAGE_INGEST_SQL = """
WITH cls AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label
             FROM (SELECT DISTINCT class_name FROM images)),
l AS (SELECT i.*, CASE WHEN len(shape) = 2 THEN 'grey'
                       WHEN shape[1] IN (1, 3, 4) AND shape[1] < shape[2] THEN 'chw'
                       WHEN shape[3] IN (1, 3, 4) THEN 'hwc' ELSE 'chw' END AS layout FROM images i),
d AS (SELECT *,
        CASE layout WHEN 'grey' THEN 1 WHEN 'chw' THEN shape[1] ELSE shape[3] END AS c,
        CASE layout WHEN 'grey' THEN shape[1] WHEN 'chw' THEN shape[2] ELSE shape[1] END AS h,
        CASE layout WHEN 'grey' THEN shape[2] WHEN 'chw' THEN shape[3] ELSE shape[2] END AS w FROM l)
SELECT image_id, split, cls.label, layout, CAST(c AS INTEGER) AS channels, CAST(h AS INTEGER) AS height,
  CAST(w AS INTEGER) AS width,
  CASE WHEN layout = 'hwc'
       THEN list_transform(range(c * h * w), lambda i: pixels[(i % (h * w)) * c + i // (h * w) + 1])
       ELSE pixels END AS pixels
FROM d JOIN cls USING (class_name)
"""

NORMALIZE_IMAGES_SQL = f"""
WITH ing AS ({IMAGE_INGEST_SQL}),
m AS (SELECT avg(CAST(x AS DOUBLE)) AS mean, stddev_samp(CAST(x AS DOUBLE)) AS sd FROM (SELECT unnest(pixels) AS x FROM images))
SELECT image_id, split, label, channels, height, width,
  CAST(list_transform(pixels, lambda v: greatest(least((CAST(v AS DOUBLE) - m.mean) / (m.sd + 1e-5), 2.5), -2.5)) AS FLOAT[])
    AS pixels
FROM ing, m
"""

CHANNEL_STATS_SQL = f"""
WITH ing AS ({IMAGE_INGEST_SQL}),
v AS (SELECT height * width AS hw, CAST(unnest(pixels) AS DOUBLE) AS x, unnest(range(len(pixels))) AS p FROM ing),
g AS (SELECT min(x) AS gmin, max(x) AS gmax FROM v),
c AS (SELECT CAST(p // hw AS INTEGER) AS channel, x FROM v)
SELECT channel, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min, max(x) AS max,
  100.0 * count(*) FILTER (WHERE abs(x - gmin) <= 1e-4 OR abs(x - gmax) <= 1e-4) / count(*) AS saturated_pct,
  100.0 * count(*) FILTER (WHERE abs(x - gmin) <= 1e-4 OR abs(x - gmax) <= 1e-4) / count(*) > 20 AS warn
FROM c, g GROUP BY channel
"""
