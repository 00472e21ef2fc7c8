"""Common Log Format ingestion with a quarantine for lines that do not parse.

A line is good when a prefix matches ``LOG_LINE_PATTERN`` (one white-space
character may precede the closing quote and the protocol may be missing),
the first 20 characters of the bracketed time parse as
``dd/MMM/yyyy:HH:mm:ss`` and the size is '-' or digits. The zone offset is
ignored: ``date_time`` is the clock time as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import spread
from tessera.sources.tables import Parsed, parse_barrier

# host ident user [time zone] "method endpoint protocol" code size
LOG_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s?" (\d{3}) (\S+)'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

REQUEST_COLUMNS = [
    "line_id",
    "host",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]


# The same grammar with the time and zone captured apart, so that no
# captured group holds white space: the groups can be joined by single spaces
# in one replacement and split back, one regex pass for all fields.
_FIELDS_PATTERN = (
    r'(?s)^(\S+) (\S+) (\S+) \[([\w:/]+)\s([+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s?" (\d{3}) (\S+).*'
)
_FIELDS_OUT = "$1 $2 $3 $4 $6 $7 $8 $9 $10"


def tag_access_log(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Every input line with its parsed fields and an ``ok`` flag."""
    line = F.col(line_col)
    fields = F.regexp_replace(line, _FIELDS_PATTERN, _FIELDS_OUT)
    # A match drops brackets and quotes, so a line that stays as it is has none. Malformed
    # UTF-8 changes in any case; only such lines are matched once more.
    matched = F.coalesce((fields != line) & (F.is_valid_utf8(line) | line.rlike(LOG_LINE_PATTERN)), F.lit(False))
    f = F.split(fields, " ", -1)
    staged = lines.select(
        F.col(id_col).alias("line_id"), line.alias("line"), matched.alias("__m"), f.alias("__f"), parse_barrier()
    )
    def field(i: int) -> Column:
        # A line that does not match leaves a shorter array: null, not an error.
        return F.try_element_at(F.col("__f"), F.lit(i + 1))

    clock, size = field(3), field(8)
    # Twenty characters of the bracketed time: a shorter clock part would
    # bring the white space into them, which never parses.
    stamp = F.when(F.length(clock) >= 20, F.substring(clock, 1, 20))
    ok = F.col("__m") & (F.col("__task") >= 0) & F.coalesce(
        F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT)).isNotNull()
        & ((size == "-") | (size.rlike(r"^[0-9]+$") & size.try_cast("bigint").isNotNull())),
        F.lit(False),
    )
    return staged.select(
        "line_id",
        "line",
        ok.alias("ok"),
        F.when(ok, field(0)).alias("host"),
        F.when(ok, field(1)).alias("client_identd"),
        F.when(ok, field(2)).alias("user_id"),
        F.when(ok, F.to_timestamp_ntz(stamp, F.lit(LOG_TIME_FORMAT))).alias("date_time"),
        F.when(ok, field(4)).alias("method"),
        F.when(ok, field(5)).alias("endpoint"),
        F.when(ok, field(6)).alias("protocol"),
        F.when(ok, field(7).cast("int")).alias("response_code"),
        F.when(ok, F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint"))).alias("content_size"),
    )


def parse_access_log(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> Parsed:
    """Split raw log lines into typed requests and quarantined raw lines."""
    tagged = tag_access_log(spread(lines), id_col, line_col)
    return Parsed.split(tagged, {c: c for c in REQUEST_COLUMNS}, ["line_id", "line"])
