"""Numeric expressions: dot products, sigmoid and log loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_dot(a: Column, b: Column | Sequence[float]) -> Column:
    """Dot product of two equal-length double arrays (or an array and a constant vector)."""
    if not isinstance(b, Column):
        b = F.array(*[F.lit(float(v)) for v in b])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def clamp(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def log_loss_term(p: Column, y: Column, eps: float = 1e-11) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)), with p moved by ``eps`` inside (0, 1)
    only when it is exactly 0 or 1."""
    q = F.when(p == 0.0, F.lit(eps)).when(p == 1.0, F.lit(1.0 - eps)).otherwise(p)
    return -(y * F.ln(q) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - q))
