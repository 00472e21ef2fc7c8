"""Plan properties that keep the jobs scalable."""

from tessera.plans import weblog, words
from tessera.sources.access_log import parse_access_log

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_stay_in_the_jvm_and_prune_columns(spark, sf_small):
    for df in (weblog.log_status_counts(spark, sf_small), weblog.log_daily_hosts(spark, sf_small), words.word_counts(spark, sf_small)):
        plan = _physical(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
    scan = [line for line in _physical(weblog.log_status_counts(spark, sf_small)).splitlines() if "FileScan" in line]
    assert scan and all("ReadSchema: struct<line:string>" in line for line in scan)


def test_top_k_does_not_sort_everything(spark, sf_small):
    plan = _physical(weblog.log_top_endpoints(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_parse_filter_runs_after_the_rows_are_spread(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet").repartition(1)
    good = parse_access_log(lines).good.groupBy("endpoint").count()
    plan = _optimized(good).splitlines()
    filters = [i for i, line in enumerate(plan) if "Filter" in line]
    shuffles = [i for i, line in enumerate(plan) if "Repartition" in line]
    assert filters and shuffles
    # Top-down listing: the filter must sit above (before) the repartition.
    assert min(filters) < min(shuffles)
    assert sum("regexp_replace" in line for line in plan if "Filter" in line) == 0
