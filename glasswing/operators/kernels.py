"""Kernel-model scoring explained by support-vector contributions.

A kernel model is ``score(x) = intercept + sum_i dual_i * K(x, s_i)`` over a
support set.  The support set is model-sized (its size is a parameter), so it
ships with each task: every row computes all its contributions, keeps the
``top`` largest by magnitude (ties by support id) and accumulates them from
the intercept, with no join and no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def kernel_matrix(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    if kernel == "rbf":
        d2 = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
        return np.exp(-gamma * d2)
    dot = a @ b.T
    if kernel == "linear":
        return dot
    if kernel == "poly":
        return (gamma * dot + coef0) ** degree
    raise ValueError(f"unsupported kernel {kernel!r}")


def fit(df: DataFrame, vec: str, target: str, support: np.ndarray, ridge: float, gamma: float) -> tuple[float, np.ndarray]:
    """Intercept and duals of an RBF kernel ridge regression over a given support set, from all rows.

    The kernels to the support vectors are the features of a least-squares fit, so each
    task adds up its part of their products, and the driver solves one system of the
    size of the support set.  If that set is the whole table, this is the exact kernel ridge.
    """
    import pandas as pd

    size = len(support) + 2

    def run(batches):
        total = np.zeros((size, size))
        for b in batches:
            if len(b):
                x = np.vstack([np.asarray(v, dtype=np.float64) for v in b[vec]])
                k = kernel_matrix(x, support, "rbf", gamma, 3, 1.0)
                columns = np.column_stack([k, np.ones(len(b)), b[target]])
                total += columns.T @ columns
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    sums = np.zeros((size, size))
    for i, j, v in df.select(vec, target).mapInPandas(run, "i long, j long, v double").groupBy("i", "j").sum("v").collect():
        sums[i, j] = v
    intercept = sums[-2, -1] / sums[-2, -2]
    penalty = ridge * kernel_matrix(support, support, "rbf", gamma, 3, 1.0)
    duals = np.linalg.lstsq(sums[:-2, :-2] + penalty, sums[:-2, -1] - intercept * sums[:-2, -2], rcond=None)[0]
    return float(intercept), duals


def contributions(df: DataFrame, key: str, vec: str, support: list[tuple[int, list[float], float]],
                  intercept: float, kernel: str = "rbf", gamma: float = 0.1, degree: int = 3,
                  coef0: float = 1.0, top: int = 5) -> DataFrame:
    """key, rank, sv_id, contribution, running, score for the ``top`` contributions of each row.

    Rows travel in Arrow batches; each batch is one (rows x support) kernel
    matrix in numpy.  Ties in magnitude break on the support id.
    """
    import pandas as pd

    ids = np.array([int(i) for i, _, _ in support])
    sv = np.array([s for _, s, _ in support], dtype=np.float64)
    duals = np.array([d for _, _, d in support], dtype=np.float64)
    key_type = df.schema[key].dataType.simpleString()

    def run(batches):
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack([np.asarray(v, dtype=np.float64) for v in b[vec]])
            if kernel == "rbf":
                kx = np.exp(-gamma * ((x[:, None, :] - sv[None, :, :]) ** 2).sum(axis=2))
            elif kernel == "linear":
                kx = x @ sv.T
            elif kernel == "poly":
                kx = (gamma * (x @ sv.T) + coef0) ** degree
            else:
                raise ValueError(f"unsupported kernel {kernel!r}")
            c = kx * duals[None, :]
            score = intercept + c.sum(axis=1)
            k = min(top, len(ids))
            keys, ranks, svs, cs, runs, scores = [], [], [], [], [], []
            for i, row in enumerate(c):
                order = np.lexsort((ids, -np.abs(row)))[:k]
                run_sum = intercept + np.cumsum(row[order])
                keys.extend([b[key].iloc[i]] * k)
                ranks.extend(range(1, k + 1))
                svs.extend(ids[order].tolist())
                cs.extend(row[order].tolist())
                runs.extend(run_sum.tolist())
                scores.extend([float(score[i])] * k)
            yield pd.DataFrame({key: keys, "rank": ranks, "sv_id": svs, "contribution": cs,
                                "running": runs, "score": scores})

    schema = f"`{key}` {key_type}, rank int, sv_id bigint, contribution double, running double, score double"
    return df.select(key, vec).mapInPandas(run, schema)
