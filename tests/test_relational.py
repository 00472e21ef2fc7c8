import pytest
from pyspark.sql import functions as F

from tessera.operators import custom
from tessera.operators.relational import ordered_prefix
from tessera.plans import relational as rel
from tessera.plans import weblog
from tests.oracle import assert_same

CASES = [
    ("scan_text_lines", rel.SCAN_TEXT_LINES_SQL),
    ("scan_values", rel.SCAN_VALUES_SQL),
    ("project_columns", rel.PROJECT_COLUMNS_SQL),
    ("filter_rows", rel.FILTER_ROWS_SQL),
    ("explode_rows", rel.EXPLODE_ROWS_SQL),
    ("sample_fixed", rel.SAMPLE_FIXED_SQL),
    ("split_dataset", rel.SPLIT_DATASET_SQL),
    ("join_inner", rel.JOIN_INNER_SQL),
    ("join_left_default", rel.JOIN_LEFT_DEFAULT_SQL),
    ("join_anti", rel.JOIN_ANTI_SQL),
    ("join_broadcast", rel.JOIN_BROADCAST_SQL),
    ("agg_global", rel.AGG_GLOBAL_SQL),
    ("agg_by_key", rel.AGG_BY_KEY_SQL),
    ("agg_collect", rel.AGG_COLLECT_SQL),
    ("agg_value_counts", rel.AGG_VALUE_COUNTS_SQL),
    ("agg_distinct", rel.AGG_DISTINCT_SQL),
    ("window_row_index", rel.WINDOW_ROW_INDEX_SQL),
    ("window_running_sum", rel.WINDOW_RUNNING_SUM_SQL),
    ("sort_rows", rel.SORT_ROWS_SQL),
    ("top_k_hosts", rel.TOP_K_HOSTS_SQL),
    ("limit_rows", rel.LIMIT_ROWS_SQL),
    ("union_all", rel.UNION_ALL_SQL),
    ("udf_scalar", rel.UDF_SCALAR_SQL),
    ("udf_aggregate", rel.UDF_AGGREGATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_relational_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(rel, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(rel, name)(spark, odd_dir), sql, odd_dir)


def test_range_literals(spark):
    df = spark.range(0, 100000)
    r = df.agg(F.sum("id").alias("s"), F.sum(F.when(F.col("id") % 7 == 0, F.col("id")).otherwise(0)).alias("m")).first()
    assert (r.s, r.m) == (4999950000, 714264285)


def test_sample_with_replacement(spark, sf_medium):
    out = rel.sample_with_replacement(spark, sf_medium, n=50, seed=3).collect()
    assert len(out) == 50 and sorted(r.draw for r in out) == list(range(50))
    again = rel.sample_with_replacement(spark, sf_medium, n=50, seed=3).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_agg_vector_matches_numpy(spark, sf_medium):
    import numpy as np

    from tessera.plans import songs

    feats = np.array([r.features for r in songs.ingest_song_points(spark, sf_medium).collect()])
    got = {r.pos: (r.sum, r.mean) for r in rel.agg_vector(spark, sf_medium).collect()}
    assert np.allclose([got[i][0] for i in range(12)], feats.sum(axis=0))
    assert np.allclose([got[i][1] for i in range(12)], feats.mean(axis=0))


def test_custom_function_jobs_against_pandas(spark, sf_small):
    out = rel.custom_function_jobs(spark, sf_small).toPandas()
    lines = spark.read.parquet(f"{sf_small}/book_lines.parquet").toPandas()
    rows = out[out.job == "row"].set_index("key")["value"]
    assert all(rows[str(r.line_id)] == len(r.line) for r in lines.itertuples())
    words = {}
    for line in lines["line"]:
        for w in set(line.lower().split()):
            words[w] = words.get(w, 0) + 1
    table = out[out.job == "table"].set_index("key")["value"].to_dict()
    assert table == {k: float(v) for k, v in words.items()}
    log = weblog.requests(spark, sf_small).groupBy("host").count().toPandas().set_index("host")["count"].to_dict()
    agg = out[out.job == "aggregate"].set_index("key")["value"].to_dict()
    assert agg == {k: float(v) for k, v in log.items()}
    assert out[out.job == "partition"]["value"].sum() == spark.read.parquet(f"{sf_small}/access_log.parquet").count()


def test_merge_aggregate_splits_a_hot_key(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").cast("long").alias("v"))
    out = {r.k: r.v for r in custom.merge_aggregate(df, ["k"], "v", lambda a, b: a + b, "long", salts=8).collect()}
    assert out == {1: sum(range(0, 5000, 3)), 0: sum(i for i in range(5000) if i % 3)}


def test_merge_aggregate_folds_equal_rows_before_the_shuffle(spark):
    df = spark.range(0, 4000, numPartitions=4).select(F.lit(None).cast("string").alias("k"), F.lit(2).cast("long").alias("v"))
    longest = lambda a, b: [a[0] + b[0], max(a[1], b[1])]
    pairs = df.select("k", F.array("v", F.lit(1).cast("long")).alias("v"))
    out = custom.merge_aggregate(pairs, ["k"], "v", longest, "array<long>").collect()
    assert [(r.k, list(r.v)) for r in out] == [(None, [8000, 1])]


def test_row_function_as_predicate(spark):
    df = spark.createDataFrame([("a",), ("bbb",)], "s string")
    longer = custom.row_function(lambda s: s.str.len() > 1, "boolean")
    assert [r.s for r in df.where(longer("s")).collect()] == ["bbb"]


def test_partition_totals_do_not_depend_on_partitioning(spark, sf_small):
    from tessera.operators import custom

    raw = spark.read.parquet(f"{sf_small}/access_log.parquet")
    a = rel.udf_partitions(spark, sf_small).agg(F.sum("lines"), F.sum("chars")).first()
    b = custom.partition_function(raw.repartition(5), rel._lines_and_chars, "partition int, lines long, chars long")
    b = b.agg(F.sum("lines"), F.sum("chars")).first()
    assert tuple(a) == tuple(b)


def test_running_sums_are_exact_and_stay_in_the_jvm(spark):
    big = 2**53
    df = spark.createDataFrame([(i, None if i == 2 else big + 1) for i in range(6)], "k long, v long").repartition(3)
    out = ordered_prefix(df, ["k"], sum_cols=["v"], partitions=3)
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    got = [(r.idx, r.v_running) for r in out.orderBy("k").collect()]
    assert got == [(i, (i + 1 - (i >= 2)) * (big + 1)) for i in range(6)]


def test_merge_aggregate_takes_many_keys_in_batches(spark):
    df = spark.range(0, 40_000, numPartitions=4).select((F.col("id") % 15_000).alias("k"), F.col("id").alias("v"))
    out = custom.merge_aggregate(df, ["k"], "v", lambda a, b: a + b, "long")
    # A function called for each group would take much longer with many keys.
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()
    want = {r.k: r.v for r in df.groupBy("k").agg(F.sum("v").alias("v")).collect()}
    rows = out.collect()
    assert {r.k: r.v for r in rows} == want and len(rows) == len(want)
    zeros = spark.createDataFrame([(0.0, 1), (-0.0, 2), (None, 3)], "k double, v long")
    assert sorted(r.v for r in custom.merge_aggregate(zeros, ["k"], "v", lambda a, b: a + b, "long").collect()) == [3, 3]
    assert [r.v for r in custom.merge_aggregate(df, [], "v", lambda a, b: a + b, "long").collect()] == [sum(range(40_000))]
