"""Linear least squares by full-batch gradient descent.

The gradient of the squared error is linear in the weights:
``sum_i (v.x_i - y_i) x_i = G v - b`` with ``G = X'X`` and ``b = X'y``. One
Spark pass therefore collects ``G``, ``b``, ``y'y`` and ``n`` per split (a
(d+1) x (d+1) matrix, independent of the row count), and every descent step,
error and candidate comparison afterwards is exact arithmetic on those
moments. A 500-step fit costs one scan of the data instead of 500.

Partial moments are computed per Arrow batch with NumPy inside the tasks
and summed by ``Summarizer`` (a JVM aggregate with partial merging) in two
levels, so that no task receives a matrix from every task of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import array_dot
from tessera.session import ship_package

# Sums of the first level for each group; the second adds up this many matrices at most.
FIRST_SUMS = 1_000


@dataclass
class Moments:
    """Sufficient statistics of one group: ``X`` carries a trailing 1 column."""

    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    sum_y: float

    @property
    def d(self) -> int:
        return self.xtx.shape[0]

    def sse(self, v: np.ndarray) -> float:
        """Sum of squared errors of predictions ``X v`` (v has d entries)."""
        with np.errstate(all="ignore"):
            return float(v @ self.xtx @ v - 2.0 * v @ self.xty + self.yty)

    def rmse(self, v: np.ndarray) -> float:
        if self.n == 0:
            return float("nan")
        sse = self.sse(v)
        with np.errstate(all="ignore"):
            # Rounding can leave a tiny negative sum for a perfect fit.
            return float(np.sqrt(max(sse, 0.0) / self.n)) if np.isfinite(sse) else float(np.sqrt(sse / self.n))

    def without_intercept(self) -> "Moments":
        return Moments(self.n, self.xtx[:-1, :-1], self.xty[:-1], self.yty, self.sum_y)


def moments_by_group(df: DataFrame, features: str, label: str, group: str | None = None) -> dict:
    """``{group value: Moments}`` with a constant 1 appended to the features.

    Each task folds its Arrow batches into one packed row per group; the
    packed rows are summed element-wise, first for every ``FIRST_SUMS``-th task.
    """
    ship_package(df.sparkSession)
    gcol = F.col(group).cast("string") if group else F.lit("all")
    staged = df.select(gcol.alias("__g"), F.col(features).alias("__x"), F.col(label).cast("double").alias("__y"))
    schema = T.StructType([T.StructField("__g", T.StringType()), T.StructField("__packed", T.ArrayType(T.DoubleType()))])

    def fold(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, part in pdf.groupby("__g", sort=False):
                x = np.vstack(part["__x"].to_numpy()).astype(np.float64)
                x = np.hstack([x, np.ones((x.shape[0], 1))])
                y = part["__y"].to_numpy(dtype=np.float64)
                packed = np.concatenate([(x.T @ x).ravel(), x.T @ y, [y @ y, y.sum(), float(len(y))]])
                acc[g] = acc[g] + packed if g in acc else packed
        if acc:
            yield pd.DataFrame({"__g": list(acc), "__packed": [v.tolist() for v in acc.values()]})

    partial = staged.mapInPandas(fold, schema)
    tasks = partial.select("__g", array_to_vector("__packed").alias("s"), F.pmod(F.spark_partition_id(), F.lit(FIRST_SUMS)).alias("__part"))
    first = tasks.groupBy("__g", "__part").agg(Summarizer.sum(F.col("s")).alias("s"))
    summed = first.groupBy("__g").agg(Summarizer.sum(F.col("s")).alias("s")).collect()
    out = {}
    for row in summed:
        s = row["s"].toArray()
        d = int(round((-1 + np.sqrt(1 + 4 * (len(s) - 3))) / 2))
        out[row["__g"]] = Moments(
            n=int(round(s[-1])), xtx=s[: d * d].reshape(d, d), xty=s[d * d : d * d + d], yty=float(s[-3]), sum_y=float(s[-2])
        )
    return out


def plain_descent(m: Moments, iters: int) -> list[tuple[int, float, np.ndarray]]:
    """Least squares without intercept from w = 0, step 1 / (n sqrt(t)).

    Returns ``(t, rmse before the update, w after it)`` for t = 1..iters.
    """
    g = m.without_intercept()
    w = np.zeros(g.d)
    out = []
    for t in range(1, iters + 1):
        err = g.rmse(w)
        with np.errstate(all="ignore"):
            w = w - (1.0 / (g.n * np.sqrt(t))) * (g.xtx @ w - g.xty)
        out.append((t, err, w.copy()))
    return out


def ridge_descent(m: Moments, iters: int, step: float, reg: float) -> np.ndarray:
    """Weights then intercept, from weights 0 and intercept 1:
    ``v <- v (1 - eta reg) - eta (G v - b) / n`` with ``eta = step / sqrt(t)``.
    The intercept is penalised like the weights. Divergence is not an error.

    Along an eigenvector of ``G`` a step multiplies the distance from the optimum by
    ``1 - eta a``, ``a`` being the eigenvalue over ``n`` plus ``reg``. All steps together
    are the product of these factors, so a fit that first diverges and then
    shrinks again isn't swamped by the rounding errors of its largest values.
    """
    values, vectors = np.linalg.eigh(m.xtx)
    eta = step / np.sqrt(np.arange(1, iters + 1))
    start = vectors[-1]  # of weights 0 and intercept 1
    pull = vectors.T @ m.xty / m.n
    a = np.maximum(values, 0.0) / m.n + reg
    with np.errstate(all="ignore"):
        left = np.prod(1.0 - np.outer(eta, a), axis=0)
        # Nearly flat directions: 1 - left would cancel.
        flat = a * eta.max(initial=0.0) < 0.5
        gone = np.where(flat, -np.expm1(np.log1p(-np.outer(eta, np.where(flat, a, 0.0))).sum(axis=0)), 1.0 - left)
        reached = np.where(a > 0, gone / np.where(a > 0, a, 1.0), eta.sum())
        return vectors @ (start * left + pull * reached)


def ridge_candidates(m: Moments, iters: int, params: Sequence[tuple[float, float]]) -> list[np.ndarray]:
    return [ridge_descent(m, iters, step, reg) for step, reg in params]


def predict(features: Column, v: np.ndarray) -> Column:
    """``v . (x, 1)`` as a JVM expression with the weights inlined."""
    return array_dot(features, [float(x) for x in v[:-1]]) + F.lit(float(v[-1]))


def interactions(features: Column) -> Column:
    """The originals followed by all ordered products x_i x_j, row-major."""
    return F.concat(features, F.flatten(F.transform(features, lambda a: F.transform(features, lambda b: a * b))))
