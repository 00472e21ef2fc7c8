"""Click-log lines: a 0/1 label and 39 raw feature fields, tab or comma separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import spread
from tessera.sources.tables import Parsed, guard_ok, parse_barrier

N_FIELDS = 40


def parse_click_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """Wide good rows ``(line_id, label, fields array<string>)`` and the quarantine.

    A trailing carriage return is removed first. A line is good when it
    splits on tab or comma into exactly 40 fields and the first is '0' or
    '1'; empty fields are kept as ''.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = F.split(text, r"[\t,]", -1)
    ok = F.coalesce((F.size(parts) == N_FIELDS) & parts[0].isin("0", "1"), F.lit(False))
    tagged = spread(lines).select(
        F.col(id_col).alias("line_id"), F.col(line_col).alias("line"), parts.alias("__p"), ok.alias("ok"), parse_barrier()
    )
    tagged = guard_ok(tagged)
    fields = F.slice("__p", 2, N_FIELDS - 1)
    return Parsed.split(tagged, {"line_id": "line_id", "label": F.col("__p")[0].cast("double"), "fields": fields}, ["line_id", "line"])


def long_features(wide: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line and field: ``(line_id, label, *keep, feature_id, value)``."""
    return wide.select("line_id", "label", *keep, F.posexplode("fields").alias("feature_id", "value")).withColumn(
        "feature_id", F.col("feature_id").cast("int")
    )
