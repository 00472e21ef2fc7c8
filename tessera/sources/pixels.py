"""Pixel time series lines: ``x y v1 ... vN``, white-space separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import spread
from tessera.sources.tables import Parsed, guard_ok, parse_barrier

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_series(lines: DataFrame, length: int = 240, id_col: str = "series_id", line_col: str = "line") -> Parsed:
    """``(x, y, series array<double>)`` for lines with two integers and
    ``length`` finite decimals; every other line is quarantined raw."""
    trimmed = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    parts = F.split(trimmed, r"\s+", -1)
    samples = F.transform(F.slice(parts, 3, length), lambda s: s.try_cast("double"))
    ok = (
        (F.size(parts) == length + 2)
        & parts[0].rlike(INTEGER)
        & parts[1].rlike(INTEGER)
        & parts[0].try_cast("int").isNotNull()
        & parts[1].try_cast("int").isNotNull()
        & F.forall(F.slice(parts, 3, length), lambda s: s.rlike(DECIMAL))
        & F.forall(samples, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    )
    tagged = spread(lines).select(
        F.col(id_col).alias("series_id"),
        F.col(line_col).alias("line"),
        parts.alias("__p"),
        samples.alias("__s"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        parse_barrier(),
    )
    tagged = guard_ok(tagged)
    x, y = (F.col("__p")[i].cast("int") for i in (0, 1))
    return Parsed.split(tagged, {"x": x, "y": y, "series": F.col("__s")}, ["series_id", "line"])
