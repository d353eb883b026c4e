"""Least squares and ridge regression from sufficient statistics.

For d features the normal equations need only X'X and X'y (with a column of
ones for the intercept): (d+1)(d+2)/2 + (d+1) sums.  One aggregation computes
them per group (a fold, a split, a fraction of the rows), partial aggregation
makes the shuffle a few hundred numbers per task, and the driver solves the
small systems.  The held-out error of any fitted variant on a group follows
from that group's own statistics (SSE = y'y - 2 w'X'y + w'X'X w), so scoring
needs no further pass.  This is exact (no iterative solver) and costs one
pass whatever the number of folds, splits or trials.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _terms(features: list[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(features) + 1), 2))


def gram(df: DataFrame, features: list[str], target: str, by: list[str | Column] | None = None) -> DataFrame:
    """Per group: n, sum of y^2, and the entries of X'X and X'y (X with a leading 1)."""
    x = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i, j in _terms(features)]
    aggs += [F.sum(x[i] * y).alias(f"b_{i}") for i in range(len(features) + 1)]
    return df.groupBy(*(by or [])).agg(*aggs)


def to_system(row, features: list[str]) -> tuple[np.ndarray, np.ndarray, float, int]:
    k = len(features) + 1
    a = np.zeros((k, k))
    for i, j in _terms(features):
        a[i, j] = a[j, i] = row[f"g_{i}_{j}"] or 0.0
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(k)])
    return a, b, float(row["yy"] or 0.0), int(row["n"])


def solve(a: np.ndarray, b: np.ndarray, alpha: float = 0.0) -> np.ndarray:
    """Weights [intercept, w1..wd] minimising squared error + alpha * |w|^2 (intercept free)."""
    reg = alpha * np.eye(len(b))
    reg[0, 0] = 0.0
    try:
        return np.linalg.solve(a + reg, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a + reg, b, rcond=None)[0]


def predict(weights: np.ndarray | list[float], features: list[str]) -> Column:
    w = [float(v) for v in weights]
    out = F.lit(w[0])
    for f, v in zip(features, w[1:]):
        out = out + F.lit(v) * F.col(f).cast("double")
    return out


def complete_rows(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Rows where every feature and the target is present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in features + [target]:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return df.where(cond)
