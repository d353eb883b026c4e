"""Health scorecards: the findings of many checks as one issue list.

Every check already returns a small table; each is mapped to the common issue
schema ``check, subject, severity, value, threshold, advice`` and the tables
are unioned.  ``n_same_severity`` counts the issues that share a row's
severity, so the list also serves as its own summary.  Only findings above OK
become issues; an empty list means the data is healthy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ISSUE_COLUMNS = ["check", "subject", "severity", "value", "threshold", "advice"]


def issues(df: DataFrame, check: str, subject: Column, severity: Column, value: Column,
           threshold: float | Column | None, advice: str) -> DataFrame:
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return df.select(
        F.lit(check).alias("check"), subject.cast("string").alias("subject"), severity.alias("severity"),
        value.cast("double").alias("value"), thr.cast("double").alias("threshold"), F.lit(advice).alias("advice"),
    ).where(F.col("severity").isin("CRITICAL", "WARNING"))


def scorecard(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The issue list has one row per finding, so a global window over it is small.
    return out.withColumn("n_same_severity", F.count(F.lit(1)).over(Window.partitionBy("severity")))


def sev(cond_critical: Column | None, cond_warning: Column | None) -> Column:
    e = None
    if cond_critical is not None:
        e = F.when(cond_critical, "CRITICAL")
    if cond_warning is not None:
        e = F.when(cond_warning, "WARNING") if e is None else e.when(cond_warning, "WARNING")
    return e.otherwise("OK")
