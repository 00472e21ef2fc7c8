"""Comma-separated labelled points: a label, then a fixed number of features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import spread
from tessera.sources.tables import Parsed, guard_ok, parse_barrier

# A finite decimal number: optional sign, digits, optional point and exponent.
NUMBER = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def parse_points(lines: DataFrame, n_features: int = 12, id_col: str = "point_id", line_col: str = "line") -> Parsed:
    """``(point_id, label, features array<double>)`` for lines of exactly
    ``n_features + 1`` numbers; every other line is quarantined raw."""
    pattern = rf"^{NUMBER}(,{NUMBER}){{{n_features}}}\z"
    line = F.col(line_col)
    values = F.transform(F.split(line, ",", -1), lambda s: s.try_cast("double"))
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    ok = F.coalesce(line.rlike(pattern), F.lit(False)) & F.coalesce(finite, F.lit(False))
    tagged = spread(lines).select(
        F.col(id_col).alias("point_id"), line.alias("line"), values.alias("__v"), ok.alias("ok"), parse_barrier()
    )
    tagged = guard_ok(tagged)
    features = F.slice("__v", 2, n_features)
    return Parsed.split(tagged, {"point_id": "point_id", "label": F.col("__v")[0], "features": features}, ["point_id", "line"])
