"""Linear regression by full-batch gradient descent, with one data pass per fit.

With squared loss the gradient at w is 2 (G w - h) and the loss is
wᵀ G w - 2 wᵀ h + c, where G = mean(x xᵀ), h = mean(x y) and c = mean(y²)
over the rows (x has a leading 1). A single distributed aggregate of these
moments therefore yields the whole step history; the steps themselves are
d x d matrix products on the driver (d = features + 1, model-sized). The
per-step data scan of the textbook loop, ``gradient_step``, is kept as the
reference implementation and agrees with the moment path.

Cross-validation aggregates the moment sums per fold in the same single
pass; a fold's training moments are the totals minus that fold's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    names: list[str]
    mean: dict[str, float]
    std: dict[str, float]

    def columns(self) -> list[Column]:
        """Standardised features; a column with zero deviation becomes 0."""
        out = []
        for c in self.names:
            s = self.std[c]
            if not s:
                out.append(F.lit(0.0).alias(c))
            else:
                out.append(((F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(s)).alias(c))
        return out


def fit_standardizer(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> Standardizer:
    """Mean and deviation (population for ddof=0) of each column, one aggregate."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(*[x for c in cols for x in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                             sd(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    return Standardizer(list(cols), {c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] or 0.0 for c in cols})


@dataclass
class Moments:
    """Sums over rows: n, X'X (with the bias column), X'y and y'y."""

    n: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty)

    def gradient(self, w: np.ndarray, scale: float = 2.0) -> np.ndarray:
        return scale * (self.xtx @ w - self.xty) / self.n

    def mse(self, w: np.ndarray) -> float:
        return float((w @ self.xtx @ w - 2 * w @ self.xty + self.yty) / self.n)


def _moment_aggs(features: Sequence[Column], y: Column) -> list[Column]:
    xs = [F.lit(1.0)] + list(features)
    d = len(xs)
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"h{i}"))
    aggs.append(F.sum(y * y).alias("c"))
    return aggs


def _moments_from_row(row, d: int) -> Moments:
    g = np.zeros((d, d))
    h = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
        h[i] = row[f"h{i}"] or 0.0
    return Moments(float(row["n"] or 0.0), g, h, float(row["c"] or 0.0))


def moments(df: DataFrame, features: Sequence[Column], y: Column) -> Moments:
    """The moment sums in one aggregate."""
    return _moments_from_row(df.agg(*_moment_aggs(features, y)).first(), len(features) + 1)


def fold_moments(df: DataFrame, features: Sequence[Column], y: Column, fold: str = "fold") -> dict[int, Moments]:
    """Moment sums per fold, one grouped aggregate (one row per fold)."""
    rows = df.groupBy(fold).agg(*_moment_aggs(features, y)).collect()
    return {r[fold]: _moments_from_row(r, len(features) + 1) for r in rows}


def baseline_weights(m: Moments) -> np.ndarray:
    """Bias = mean of y, every other weight 0."""
    w = np.zeros(m.xtx.shape[0])
    w[0] = m.xty[0] / m.n
    return w


def penalty_gradient(w: np.ndarray, penalty: str | None, lam: float) -> np.ndarray:
    """Ridge adds 2 lam w, lasso lam sign(w); the bias is never penalised."""
    g = np.zeros_like(w)
    if penalty == "ridge":
        g[1:] = 2 * lam * w[1:]
    elif penalty == "lasso":
        g[1:] = lam * np.sign(w[1:])
    elif penalty is not None:
        raise ValueError(f"unknown penalty {penalty!r}")
    return g


def descend(m: Moments, w0: np.ndarray, steps: int, lr: float = 0.1, penalty: str | None = None,
            lam: float = 0.0, scale: float = 2.0, test: Moments | None = None) -> list[dict]:
    """History after each step: step, weights, mse (train) and, if given, test_mse."""
    w = np.array(w0, dtype=float)
    out = []
    for t in range(1, steps + 1):
        w = w - lr * (m.gradient(w, scale) + penalty_gradient(w, penalty, lam))
        rec = {"step": t, "weights": w.copy(), "mse": m.mse(w)}
        if test is not None:
            rec["test_mse"] = test.mse(w)
        out.append(rec)
    return out


def gradient_step(df: DataFrame, features: Sequence[Column], y: Column, w: np.ndarray, lr: float = 0.1) -> np.ndarray:
    """One full-batch step by a direct scan: w - lr * 2 * mean(e x), e = w.x - y."""
    xs = [F.lit(1.0)] + list(features)
    pred = F.lit(float(w[0]))
    for wj, x in zip(w[1:], xs[1:]):
        pred = pred + F.lit(float(wj)) * x
    e = pred - y
    row = df.agg(*[F.avg(e * x).alias(f"g{i}") for i, x in enumerate(xs)]).first()
    g = np.array([row[f"g{i}"] for i in range(len(xs))])
    return w - lr * 2 * g


def residuals(df: DataFrame, features: Sequence[Column], y: Column, w: np.ndarray, name: str = "residual") -> Column:
    """y - prediction (the opposite sign of the error e)."""
    pred = F.lit(float(w[0]))
    for wj, x in zip(w[1:], features):
        pred = pred + F.lit(float(wj)) * x
    return (y - pred).alias(name)
