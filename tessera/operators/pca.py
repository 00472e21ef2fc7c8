"""Principal components of keyed vectors.

The covariance (divided by n) of d-dimensional vectors is reduced from one
pass of per-batch Gram matrices (:func:`tessera.operators.regression.moments_by_group`),
so its cost does not depend on d beyond d^2 per row. The d x d
eigenproblem is solved on the driver; scores are computed back on the
executors as dot products with the loadings inlined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import array_dot
from tessera.operators.regression import Moments, moments_by_group


@dataclass
class PcaFit:
    n: int
    mean: np.ndarray
    cov: np.ndarray
    eigenvalues: np.ndarray  # descending
    components: np.ndarray  # columns, signed so the largest-magnitude entry is positive


def covariance(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Column means and covariance (divided by n) from moments with a trailing 1."""
    d = m.d - 1
    sums = m.xtx[:d, d]
    mean = sums / m.n
    cov = m.xtx[:d, :d] / m.n - np.outer(mean, mean)
    return mean, (cov + cov.T) / 2.0


def signed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, c])))
        if out[j, c] < 0:
            out[:, c] = -out[:, c]
    return out


def fit_from_moments(m: Moments) -> PcaFit:
    mean, cov = covariance(m)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return PcaFit(m.n, mean, cov, vals[order], signed(vecs[:, order]))


def fit_by_group(df: DataFrame, vectors: str, group: str | None = None) -> dict[str, PcaFit]:
    """One PCA per group value, all from a single pass over ``df``."""
    staged = df.withColumn("__zero", F.lit(0.0))
    return {g: fit_from_moments(m) for g, m in moments_by_group(staged, vectors, "__zero", group).items()}


def scores(vec: Column, fit: PcaFit, k: int) -> list[Column]:
    """Projections of the uncentred vector on the top ``k`` components."""
    return [array_dot(vec, [float(x) for x in fit.components[:, c]]) for c in range(k)]


def variance_explained(fit: PcaFit, k: int) -> float:
    return float(fit.eigenvalues[:k].sum() / fit.eigenvalues.sum())
