import pytest
from pyspark.sql import functions as F

from tessera.plans import weblog
from tessera.sources.access_log import parse_access_log
from tests.oracle import assert_same

CASES = [
    ("access_log_ingest", weblog.ACCESS_LOG_INGEST_SQL),
    ("log_quarantine_counts", weblog.LOG_QUARANTINE_COUNTS_SQL),
    ("log_hourly_requests", weblog.LOG_HOURLY_REQUESTS_SQL),
    ("log_host_visits", weblog.LOG_HOST_VISITS_SQL),
    ("log_host_retention", weblog.LOG_HOST_RETENTION_SQL),
    ("log_size_stats", weblog.LOG_SIZE_STATS_SQL),
    ("log_status_counts", weblog.LOG_STATUS_COUNTS_SQL),
    ("log_status_share", weblog.LOG_STATUS_SHARE_SQL),
    ("log_frequent_hosts", weblog.LOG_FREQUENT_HOSTS_SQL),
    ("log_endpoint_hits", weblog.LOG_ENDPOINT_HITS_SQL),
    ("log_top_endpoints", weblog.LOG_TOP_ENDPOINTS_SQL),
    ("log_top_error_endpoints", weblog.LOG_TOP_ERROR_ENDPOINTS_SQL),
    ("log_unique_hosts", weblog.LOG_UNIQUE_HOSTS_SQL),
    ("log_daily_hosts", weblog.LOG_DAILY_HOSTS_SQL),
    ("log_daily_requests_per_host", weblog.LOG_DAILY_REQUESTS_PER_HOST_SQL),
    ("log_404_count", weblog.LOG_404_COUNT_SQL),
    ("log_404_endpoints", weblog.LOG_404_ENDPOINTS_SQL),
    ("log_404_top_endpoints", weblog.LOG_404_TOP_ENDPOINTS_SQL),
    ("log_404_top_hosts", weblog.LOG_404_TOP_HOSTS_SQL),
    ("log_404_by_day", weblog.LOG_404_BY_DAY_SQL),
    ("log_404_top_days", weblog.LOG_404_TOP_DAYS_SQL),
    ("log_404_by_hour", weblog.LOG_404_BY_HOUR_SQL),
    ("sample_log_lines", weblog.SAMPLE_LOG_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, sf_medium, name, sql):
    assert_same(getattr(weblog, name)(spark, sf_medium), sql, sf_medium)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_reports_match_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(weblog, name)(spark, odd_dir), sql, odd_dir)


def test_line_grammar(spark):
    # Made-up log lines covering each quarantine rule.
    lines = [
        (1, 'h1 - - [01/Mar/2026:00:07:17 -0400] "GET /a HTTP/1.0" 200 953'),
        (2, 'h2 - - [01/Mar/2026:00:07:17 -0400] "GET /b HTTP/1.0 " 404 -'),
        (3, 'h3 - - [01/Mar/2026:00:07:17 -0400] "GET /c" 302 -'),
        (4, 'h4 - - [01/Marc/2026:00:07:17 -0400] "GET /d HTTP/1.0" 200 1'),
        (5, 'h5 - - [01/Mar/2026:00:07:17 -0400] "GET /e HTTP/1.0" 200 1.2e3'),
        (6, ""),
        (7, 'h7 - - [01/Mar/2026:00:07:17 -0400] "GET /f HTTP/1.0 200 5'),
        (8, 'h8 - - [08/Mar/2026:02:30:00 +0000] "GET /g HTTP/1.0" 200 7 trailing'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    parsed = parse_access_log(df)
    good = {r.line_id: r for r in parsed.good.collect()}
    bad = {r.line_id for r in parsed.bad.collect()}
    assert set(good) == {1, 2, 3, 8}
    assert bad == {4, 5, 6, 7}
    assert good[2].content_size == 0 and good[2].protocol == "HTTP/1.0"
    assert good[3].protocol == ""
    assert str(good[8].date_time) == "2026-03-08 02:30:00"


def test_malformed_text_does_not_pass_for_a_match(spark):
    # Made-up log lines with a byte that is not UTF-8. The first has all fields but no brackets and quotes.
    lines = [b"h1 - - 01/Mar/2026:00:07:17 GET /\xff HTTP/1.0 200 953", b'h2 - - [01/Mar/2026:00:07:17 -0400] "GET /\xff HTTP/1.0" 200 953', None]
    df = spark.createDataFrame(list(enumerate(map(lambda x: x and bytearray(x), lines))), "line_id bigint, raw binary")
    parsed = parse_access_log(df.select("line_id", F.col("raw").cast("string").alias("line")))
    assert [r.host for r in parsed.good.select("host").collect()] == ["h2"]
    assert sorted(r.line_id for r in parsed.bad.select("line_id").collect()) == [0, 2]


def test_only_malformed_lines_are_matched_twice(spark):
    lines = spark.createDataFrame([(1, "x")], "line_id bigint, line string")
    plan = parse_access_log(lines).good._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE(line") == 1 and "OR RLIKE(line" in plan


def test_report_survives_repartition(spark, sf_small):
    a = weblog.log_status_counts(spark, sf_small).orderBy("response_code").collect()
    df = weblog.requests(spark, sf_small).repartition(7)
    from tessera.operators.weblog import status_counts

    b = status_counts(df).orderBy("response_code").collect()
    assert a == b


def test_approx_hosts_within_error(spark, sf_medium):
    exact = weblog.log_unique_hosts(spark, sf_medium).first().n
    approx = weblog.log_approx_unique_hosts(spark, sf_medium).first().n
    assert abs(approx - exact) <= 0.05 * exact
    ex = {r.day: r.hosts for r in weblog.log_daily_hosts(spark, sf_medium).collect()}
    ap = {r.day: r.hosts for r in weblog.log_approx_daily_hosts(spark, sf_medium).collect()}
    assert set(ex) == set(ap)
    assert all(abs(ap[d] - ex[d]) <= 0.05 * ex[d] for d in ex)


def test_full_report(spark, sf_small):
    out = weblog.access_log_report(spark, sf_small)
    reports = {r.report for r in out.select("report").distinct().collect()}
    assert "404_by_hour" in reports and "size_stats" in reports
    n = out.where(F.col("report") == "quarantine_counts").agg(F.sum("value")).first()[0]
    assert n == spark.read.parquet(f"{sf_small}/access_log.parquet").count()


def test_ingest_writes_requests_and_quarantine(spark, odd_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="tessera-log-")
    written = weblog.ingest_access_log(spark, odd_dir, out)
    lines = spark.read.parquet(f"{odd_dir}/access_log.parquet")
    counts = {r.status: r.n for r in written.counts().collect()}
    assert counts["good"] + counts["bad"] == lines.count()
    assert spark.read.parquet(f"{out}/lines").where("not ok and line is null").isEmpty()
    assert written.bad.columns == ["line_id", "line"]
    ids = written.good.select("line_id").unionByName(written.bad.select("line_id"))
    assert ids.distinct().count() == lines.count()


def test_ingest_writes_line_counts(spark, sf_medium, tmp_path):
    written = weblog.ingest_access_log(spark, sf_medium, str(tmp_path / "log"))
    counts = {r.status: r.n for r in spark.read.parquet(str(tmp_path / "log" / "counts")).collect()}
    assert counts == {"good": written.good.count(), "bad": written.bad.count()}
