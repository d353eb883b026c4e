"""Convex models fitted to their optimum from sums over all rows.

A model's loss, gradient and curvature are sums of terms that each need one row.  A pass
adds them up within tasks and then across them, so the driver receives as many numbers as
the curvature has, whatever the number of rows, and takes one Newton step.  About ten
passes reach the optimum, where first-order methods need hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 200
PRECISION = 1e-9


def columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """The named columns of a batch as a matrix of doubles."""
    return np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(float) for n in names], axis=1)


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure`` (an array of ``size`` numbers) over all batches of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["at", "value"])

    out = np.zeros(size)
    found = rows.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out[found.column("at").to_numpy()] = found.column("value").to_numpy()
    return out


def moments(rows: DataFrame, features: list[str], groups: int = 1, group: str | None = None) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Rows, means and population deviations of the features over all rows outside each group.

    Without ``group`` there is one result, over all rows.  A deviation of 0 counts as 1.
    """
    shift = np.array(rows.agg(*[F.avg(f) for f in features]).first(), float) if features else np.zeros(0)
    shift = np.nan_to_num(shift)
    d = len(features)

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        # Distances from a common centre keep the sums of squares exact.
        x = columns(batch, features) - shift
        out = []
        for g in range(groups):
            part = x if group is None else x[batch.column(group).to_numpy() != g]
            out += [[len(part)], part.sum(axis=0), (part * part).sum(axis=0)]
        return np.concatenate(out)

    found = []
    for part in summed(rows, measure, groups * (1 + 2 * d)).reshape(groups, 1 + 2 * d):
        n = max(part[0], 1)
        mean = part[1 : 1 + d] / n
        spread = np.sqrt(np.maximum(part[1 + d :] / n - mean**2, 0))
        found.append((int(part[0]), mean + shift, np.where(spread <= 1e-12 * np.maximum(np.abs(shift), 1), 1.0, spread)))
    return found


class Softmax:
    """Softmax classifiers that minimise -sum(ln p) + penalty / 2 * sum of squared weights.

    Intercepts are free.  With ``group``, model g learns from all rows whose group is not g:
    all models of a cross-validation are fitted in the same passes.  ``label`` counts classes from 0.
    """

    def __init__(self, features: list[str], label: str, classes: int, penalty: float = 1.0, group: str | None = None, groups: int = 1):
        self.features, self.label, self.classes = features, label, classes
        self.penalty, self.group, self.groups = penalty, group, groups

    def inputs(self, batch: pa.RecordBatch, model: int) -> np.ndarray:
        """Standardised features behind a column of ones."""
        x = (columns(batch, self.features) - self.means[model]) / self.spreads[model]
        return np.hstack([np.ones((len(x), 1)), x])

    @staticmethod
    def shares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        scores = x @ weights.T
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def fit(self, rows: DataFrame) -> Softmax:
        """Fits ``weights`` (models, classes, 1 + features; intercepts first) and ``objective``."""
        found = moments(rows, self.features, self.groups, self.group)
        self.rows, self.means, self.spreads = zip(*found)
        k, d, models = self.classes, len(self.features) + 1, self.groups
        size = k * d
        weights = np.zeros((models, k, d))
        steps, best = np.zeros((models, k, d)), np.full(models, np.inf)
        open_ = np.array([n > 0 and k > 1 for n in self.rows])
        ridge = np.tile(np.r_[0.0, np.full(d - 1, self.penalty)], k)

        def measure(trial: np.ndarray, which: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
            def run(batch: pa.RecordBatch) -> np.ndarray:
                label, out = batch.column(self.label).to_numpy(), np.zeros((models, 1 + size + size * size))
                for m in which:
                    mine = slice(None) if self.group is None else batch.column(self.group).to_numpy() != m
                    x, y = self.inputs(batch, m)[mine], label[mine]
                    logs = self.shares(x, trial[m])
                    p = np.exp(logs)
                    out[m, 0] = -logs[np.arange(len(y)), y].sum()
                    out[m, 1 : 1 + size] = ((p - (y[:, None] == np.arange(k))).T @ x).ravel()
                    curve = out[m, 1 + size :].reshape(k, d, k, d)
                    for a in range(k):
                        for b in range(a + 1):
                            curve[a, :, b] = curve[b, :, a] = (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
                return out.ravel()

            return run

        for _ in range(PASSES):
            which = np.flatnonzero(open_)
            if not len(which):
                break
            trial = weights + steps
            sums = summed(rows, measure(trial, which), models * (1 + size + size * size)).reshape(models, -1)
            for m in which:
                flat = trial[m].ravel()
                value = sums[m, 0] + (ridge * flat * flat).sum() / 2
                if value > best[m] * (1 + 1e-14):
                    steps[m] /= 4
                    open_[m] = np.abs(steps[m]).max() > 1e-12
                    continue
                weights[m], best[m] = trial[m], value
                slope = sums[m, 1 : 1 + size] + ridge * flat
                curve = sums[m, 1 + size :].reshape(size, size) + np.diag(ridge)
                # Equal shifts of all intercepts change nothing, so the curvature has no inverse.
                step = -np.linalg.lstsq(curve, slope, rcond=1e-13)[0]
                steps[m] = step.reshape(k, d)
                open_[m] = -(slope @ step) > PRECISION * best[m]
        weights[:, :, 0] -= weights[:, :, 0].mean(axis=1, keepdims=True)
        self.weights, self.objective = weights, np.where(np.isfinite(best), best, 0.0)
        return self

    def correct(self, rows: DataFrame) -> list[tuple[int, int]]:
        """Per group, its rows and how many of them the model that has not seen them gets right."""

        def measure(batch: pa.RecordBatch) -> np.ndarray:
            group, label, out = batch.column(self.group).to_numpy(), batch.column(self.label).to_numpy(), np.zeros((self.groups, 2))
            for m in range(self.groups):
                mine = group == m
                out[m] = mine.sum(), (self.shares(self.inputs(batch, m)[mine], self.weights[m]).argmax(axis=1) == label[mine]).sum()
            return out.ravel()

        return [(int(n), int(right)) for n, right in summed(rows, measure, 2 * self.groups).reshape(-1, 2)]


def lasso(gram: np.ndarray, inner: np.ndarray, penalty: float) -> np.ndarray:
    """Weights that minimise w'Gw / 2 - w'b + penalty * sum(|w|), by coordinate descent."""
    weights = np.zeros(len(inner))
    for _ in range(100_000):
        before = weights.copy()
        for j in range(len(weights)):
            rest = inner[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rest) * max(abs(rest) - penalty, 0) / gram[j, j] if gram[j, j] > 0 else 0.0
        if np.abs(weights - before).max(initial=0) <= 1e-12 * np.abs(weights).max(initial=0):
            break
    return weights


def huber(rows: DataFrame, features: list[str], target: str, mean: np.ndarray, spread: np.ndarray, start: np.ndarray, scale: float, bend: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights (intercept first) that minimise the mean of h(residual / scale), and that mean.

    h is half the square up to ``bend`` and a straight line beyond.  A Newton step counts the rows
    below the bend only; where it doesn't help, rows are weighted anew by their residuals, which always does.
    """
    d = len(features) + 1

    def measure(weights: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
        def run(batch: pa.RecordBatch) -> np.ndarray:
            values = columns(batch, [*features, target])
            x = np.hstack([np.ones((len(values), 1)), (values[:, :-1] - mean) / spread])
            off = (values[:, -1] - x @ weights) / scale
            near = np.abs(off) <= bend
            loss = np.where(near, off * off / 2, bend * np.abs(off) - bend * bend / 2).sum()
            slope = -(np.clip(off, -bend, bend) @ x)
            sure = (x * np.minimum(1, bend / np.maximum(np.abs(off), 1e-300))[:, None]).T @ x
            return np.concatenate([[len(x), loss], slope, (x[near].T @ x[near]).ravel(), sure.ravel()])

        return run

    weights, best, steps = start, np.inf, []
    step = np.zeros(d)
    for _ in range(PASSES):
        sums = summed(rows, measure(weights + step), 2 + d + 2 * d * d)
        value = sums[1] / max(sums[0], 1)
        if value > best * (1 + 1e-14):
            if not steps:
                break
            step = steps.pop()
            continue
        weights, best = weights + step, value
        slope, newton, sure = sums[2 : 2 + d], sums[2 + d : 2 + d + d * d].reshape(d, d), sums[2 + d + d * d :].reshape(d, d)
        reweighted = -scale * np.linalg.lstsq(sure, slope, rcond=1e-13)[0]
        steps = [reweighted]
        if -(slope @ reweighted) / scale <= PRECISION * sums[1]:
            break
        step = -scale * np.linalg.lstsq(newton, slope, rcond=1e-10)[0]
    return weights, float(best)
