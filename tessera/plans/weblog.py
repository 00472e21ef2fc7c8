"""Web access-log jobs: ingest with quarantine, and the request reports.

Each report job reads ``access_log`` (``line_id``, ``line``) from the data
folder, parses it with :mod:`tessera.sources.access_log` and returns one
report. ``access_log_report`` parses once, checkpoints the requests and runs
every report over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weblog as reports
from tessera.operators.relational import hash_sample
from tessera.sources.access_log import LOG_LINE_PATTERN, parse_access_log
from tessera.session import job_folder
from tessera.sources.tables import Parsed, read_table


def parsed_log(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_access_log(read_table(spark, data_dir, "access_log"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_log(spark, data_dir).good


def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Parsed:
    """Write the requests and the quarantine (line_id, raw line) to ``out_dir/lines`` and
    the counts of good and bad lines to ``out_dir/counts`` (default: a fresh folder in the
    shared work folder); return the first two as written."""
    out_dir = out_dir or job_folder(spark, "access_log")
    written = parsed_log(spark, data_dir).write(f"{out_dir}/lines")
    written.counts().write.parquet(f"{out_dir}/counts")
    return written


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of every good line, from the written request table."""
    return ingest_access_log(spark, data_dir).good


def sample_log_lines(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded fixed-size sample of raw lines without replacement: the ``n``
    lines whose md5(seed:line_id) has the smallest leading 64 bits."""
    return hash_sample(read_table(spark, data_dir, "access_log").select("line_id", "line"), "line_id", n, seed)


def log_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_log(spark, data_dir).counts()


def log_size_stats(spark, data_dir):
    return reports.size_stats(requests(spark, data_dir))


def log_status_counts(spark, data_dir):
    return reports.status_counts(requests(spark, data_dir))


def log_status_share(spark, data_dir):
    return reports.status_share(requests(spark, data_dir))


def log_frequent_hosts(spark, data_dir):
    return reports.frequent_hosts(requests(spark, data_dir), more_than=10)


def log_endpoint_hits(spark, data_dir):
    return reports.endpoint_hits(requests(spark, data_dir))


def log_top_endpoints(spark, data_dir):
    return reports.top_endpoints(requests(spark, data_dir), k=10)


def log_top_error_endpoints(spark, data_dir):
    return reports.top_error_endpoints(requests(spark, data_dir), k=10)


def log_unique_hosts(spark, data_dir):
    return reports.unique_hosts(requests(spark, data_dir))


def log_approx_unique_hosts(spark, data_dir):
    return reports.approx_unique_hosts(requests(spark, data_dir))


def log_daily_hosts(spark, data_dir):
    return reports.daily_hosts(requests(spark, data_dir))


def log_host_retention(spark, data_dir):
    return reports.host_retention(requests(spark, data_dir))


def log_approx_daily_hosts(spark, data_dir):
    return reports.approx_daily_hosts(requests(spark, data_dir))


def log_daily_requests_per_host(spark, data_dir):
    return reports.daily_requests_per_host(requests(spark, data_dir))


def log_404_count(spark, data_dir):
    return reports.not_found_count(requests(spark, data_dir))


def log_404_endpoints(spark, data_dir):
    return reports.not_found_endpoints(requests(spark, data_dir))


def log_404_top_endpoints(spark, data_dir):
    return reports.not_found_top_endpoints(requests(spark, data_dir), k=20)


def log_404_top_hosts(spark, data_dir):
    return reports.not_found_top_hosts(requests(spark, data_dir), k=25)


def log_404_by_day(spark, data_dir):
    return reports.not_found_by_day(requests(spark, data_dir))


def log_404_top_days(spark, data_dir):
    return reports.not_found_top_days(requests(spark, data_dir), k=5)


def log_hourly_requests(spark, data_dir):
    return reports.hourly_requests(requests(spark, data_dir))


def log_host_visits(spark, data_dir):
    return reports.host_visits(requests(spark, data_dir))


def log_404_by_hour(spark, data_dir):
    return reports.not_found_by_hour(requests(spark, data_dir))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report over one parse of the log, as one long table.

    The requests and the quarantine are written once as Parquet tables and
    every report reads the written requests, scanning only the columns it
    uses. Columns: ``report``, ``key`` (the grouping value as text, null for
    one-row reports), ``metric``, ``value`` and ``rank`` (for top-k reports).
    """
    parsed = ingest_access_log(spark, data_dir)
    log = parsed.good

    def long(name: str, df: DataFrame, key: str | None, metrics: list[str]) -> DataFrame:
        rank = F.col("rank").cast("int") if "rank" in df.columns else F.lit(None).cast("int")
        keycol = F.col(key).cast("string") if key else F.lit(None).cast("string")
        parts = [
            df.select(
                F.lit(name).alias("report"),
                keycol.alias("key"),
                F.lit(m).alias("metric"),
                F.col(m).cast("double").alias("value"),
                rank.alias("rank"),
            )
            for m in metrics
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    pieces = [
        long("quarantine_counts", parsed.counts(), "status", ["n"]),
        long("size_stats", reports.size_stats(log), None, ["avg_size", "min_size", "max_size"]),
        long("status_counts", reports.status_counts(log), "response_code", ["n"]),
        long("status_share", reports.status_share(log), "response_code", ["share"]),
        long("frequent_hosts", reports.frequent_hosts(log), "host", ["n"]),
        long("endpoint_hits", reports.endpoint_hits(log), "endpoint", ["n"]),
        long("top_endpoints", reports.top_endpoints(log), "endpoint", ["n"]),
        long("top_error_endpoints", reports.top_error_endpoints(log), "endpoint", ["n"]),
        long("unique_hosts", reports.unique_hosts(log), None, ["n"]),
        long("daily_hosts", reports.daily_hosts(log), "day", ["hosts"]),
        long("daily_requests_per_host", reports.daily_requests_per_host(log), "day", ["avg_requests"]),
        long("404_count", reports.not_found_count(log), None, ["n"]),
        long("404_endpoints", reports.endpoint_hits(log.where(F.col("response_code") == 404)), "endpoint", ["n"]),
        long("404_top_endpoints", reports.not_found_top_endpoints(log), "endpoint", ["n"]),
        long("404_top_hosts", reports.not_found_top_hosts(log), "host", ["n"]),
        long("404_by_day", reports.not_found_by_day(log), "day", ["n"]),
        long("404_top_days", reports.not_found_top_days(log), "day", ["n"]),
        long("404_by_hour", reports.not_found_by_hour(log), "hour", ["n"]),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over a view named access_log.
# ---------------------------------------------------------------------------

_SQL_PATTERN = LOG_LINE_PATTERN.replace("'", "''")

PARSED_REQUESTS_SQL = f"""
WITH tagged AS (
  SELECT line_id, line,
         coalesce(regexp_matches(line, '{_SQL_PATTERN}'), false) AS m,
         regexp_extract(line, '{_SQL_PATTERN}', 1) AS host,
         regexp_extract(line, '{_SQL_PATTERN}', 2) AS client_identd,
         regexp_extract(line, '{_SQL_PATTERN}', 3) AS user_id,
         regexp_extract(line, '{_SQL_PATTERN}', 4) AS g4,
         regexp_extract(line, '{_SQL_PATTERN}', 5) AS method,
         regexp_extract(line, '{_SQL_PATTERN}', 6) AS endpoint,
         regexp_extract(line, '{_SQL_PATTERN}', 7) AS protocol,
         regexp_extract(line, '{_SQL_PATTERN}', 8) AS g8,
         regexp_extract(line, '{_SQL_PATTERN}', 9) AS g9
  FROM access_log
), checked AS (
  SELECT *,
         try_strptime(substr(g4, 1, 20), '%d/%b/%Y:%H:%M:%S') AS ts,
         m AND try_strptime(substr(g4, 1, 20), '%d/%b/%Y:%H:%M:%S') IS NOT NULL
           AND (g9 = '-' OR (regexp_full_match(g9, '[0-9]+') AND try_cast(g9 AS BIGINT) IS NOT NULL)) AS ok
  FROM tagged
), requests AS (
  SELECT line_id, host, client_identd, user_id, CAST(ts AS TIMESTAMP) AS date_time,
         method, endpoint, protocol, CAST(g8 AS INTEGER) AS response_code,
         CASE WHEN g9 = '-' THEN 0 ELSE try_cast(g9 AS BIGINT) END AS content_size
  FROM checked WHERE ok
)
"""

ACCESS_LOG_INGEST_SQL = PARSED_REQUESTS_SQL + "SELECT * FROM requests"

LOG_QUARANTINE_COUNTS_SQL = PARSED_REQUESTS_SQL + """
SELECT CASE WHEN ok THEN 'good' ELSE 'bad' END AS status, count(*)::BIGINT AS n
FROM checked GROUP BY 1"""

LOG_SIZE_STATS_SQL = PARSED_REQUESTS_SQL + """
SELECT (sum(content_size) // count(*))::BIGINT AS avg_size, min(content_size) AS min_size,
       max(content_size) AS max_size FROM requests"""

LOG_STATUS_COUNTS_SQL = PARSED_REQUESTS_SQL + """
SELECT response_code, count(*)::BIGINT AS n FROM requests GROUP BY 1"""

LOG_STATUS_SHARE_SQL = PARSED_REQUESTS_SQL + """
SELECT response_code, count(*) / (SELECT count(*) FROM requests) AS share FROM requests GROUP BY 1"""

LOG_FREQUENT_HOSTS_SQL = PARSED_REQUESTS_SQL + """
SELECT host, count(*)::BIGINT AS n FROM requests GROUP BY 1 HAVING count(*) > 10"""

LOG_ENDPOINT_HITS_SQL = PARSED_REQUESTS_SQL + """
SELECT endpoint, count(*)::BIGINT AS n FROM requests GROUP BY 1"""

LOG_TOP_ENDPOINTS_SQL = PARSED_REQUESTS_SQL + """
SELECT endpoint, n, row_number() OVER (ORDER BY n DESC, endpoint)::INTEGER AS rank
FROM (SELECT endpoint, count(*)::BIGINT AS n FROM requests GROUP BY 1)
ORDER BY n DESC, endpoint LIMIT 10"""

LOG_TOP_ERROR_ENDPOINTS_SQL = PARSED_REQUESTS_SQL + """
SELECT endpoint, n, row_number() OVER (ORDER BY n DESC, endpoint)::INTEGER AS rank
FROM (SELECT endpoint, count(*)::BIGINT AS n FROM requests WHERE response_code <> 200 GROUP BY 1)
ORDER BY n DESC, endpoint LIMIT 10"""

LOG_UNIQUE_HOSTS_SQL = PARSED_REQUESTS_SQL + """
SELECT count(DISTINCT host)::BIGINT AS n FROM requests"""

LOG_DAILY_HOSTS_SQL = PARSED_REQUESTS_SQL + """
SELECT CAST(date_time AS DATE) AS day, count(DISTINCT host)::BIGINT AS hosts FROM requests GROUP BY 1"""

LOG_HOST_RETENTION_SQL = PARSED_REQUESTS_SQL + """
, days AS (SELECT DISTINCT host, CAST(date_time AS DATE) AS day FROM requests)
, firsts AS (SELECT host, min(day) AS first_day FROM days GROUP BY host)
, sizes AS (SELECT first_day, count(*) AS size FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*)::BIGINT AS hosts, count(*) / any_value(size) AS share
FROM days JOIN firsts USING (host) JOIN sizes USING (first_day) GROUP BY first_day, day"""

LOG_DAILY_REQUESTS_PER_HOST_SQL = PARSED_REQUESTS_SQL + """
SELECT CAST(date_time AS DATE) AS day, (count(*) // count(DISTINCT host))::BIGINT AS avg_requests
FROM requests GROUP BY 1"""

LOG_404_COUNT_SQL = PARSED_REQUESTS_SQL + """
SELECT count(*) FILTER (WHERE response_code = 404)::BIGINT AS n FROM requests"""

LOG_404_ENDPOINTS_SQL = PARSED_REQUESTS_SQL + """
SELECT DISTINCT endpoint FROM requests WHERE response_code = 404"""

LOG_404_TOP_ENDPOINTS_SQL = PARSED_REQUESTS_SQL + """
SELECT endpoint, n, row_number() OVER (ORDER BY n DESC, endpoint)::INTEGER AS rank
FROM (SELECT endpoint, count(*)::BIGINT AS n FROM requests WHERE response_code = 404 GROUP BY 1)
ORDER BY n DESC, endpoint LIMIT 20"""

LOG_404_TOP_HOSTS_SQL = PARSED_REQUESTS_SQL + """
SELECT host, n, row_number() OVER (ORDER BY n DESC, host)::INTEGER AS rank
FROM (SELECT host, count(*)::BIGINT AS n FROM requests WHERE response_code = 404 GROUP BY 1)
ORDER BY n DESC, host LIMIT 25"""

LOG_404_BY_DAY_SQL = PARSED_REQUESTS_SQL + """
SELECT CAST(date_time AS DATE) AS day, count(*)::BIGINT AS n FROM requests
WHERE response_code = 404 GROUP BY 1"""

LOG_404_TOP_DAYS_SQL = PARSED_REQUESTS_SQL + """
SELECT day, n, row_number() OVER (ORDER BY n DESC, day)::INTEGER AS rank
FROM (SELECT CAST(date_time AS DATE) AS day, count(*)::BIGINT AS n FROM requests
      WHERE response_code = 404 GROUP BY 1)
ORDER BY n DESC, day LIMIT 5"""

LOG_404_BY_HOUR_SQL = PARSED_REQUESTS_SQL + """
SELECT hour(date_time)::INTEGER AS hour, count(*)::BIGINT AS n FROM requests
WHERE response_code = 404 GROUP BY 1"""

LOG_HOURLY_REQUESTS_SQL = PARSED_REQUESTS_SQL + """
SELECT hour(date_time)::INTEGER AS hour, count(*)::BIGINT AS n FROM requests GROUP BY 1"""

LOG_HOST_VISITS_SQL = PARSED_REQUESTS_SQL + """
, pauses AS (
  SELECT *, date_time - lag(date_time) OVER (PARTITION BY host ORDER BY date_time, line_id) > INTERVAL 30 MINUTES AS starts FROM requests
), visits AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host ORDER BY date_time, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM pauses
)
SELECT host, min(date_time) AS started_at, max(date_time) AS ended_at, count(*)::BIGINT AS n_requests,
       count(DISTINCT endpoint)::BIGINT AS n_endpoints, sum(content_size)::BIGINT AS bytes
FROM visits GROUP BY host, visit"""

SAMPLE_LOG_LINES_SQL = """
SELECT line_id, line FROM access_log
ORDER BY ('0x' || substr(md5('42:' || line_id), 1, 16))::UBIGINT, line_id LIMIT 1000"""
