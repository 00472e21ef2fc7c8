"""General-purpose building blocks shown over the workload tables: scans,
projections, filters, joins, aggregates, global-order windows, sorts,
limits, unions and caller-supplied functions.

Each job is one idiomatic Spark plan; none builds a cross product, and the
only broadcast is of the fixed-size film catalogue, after a size check.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import md5_prefix_hex
from tessera.operators import custom
from tessera.operators.relational import hash_sample, hash_split, ordered_prefix, top_k
from tessera.plans import weblog
from tessera.session import job_folder
from tessera.sources.catalog import ingest_listings
from tessera.sources.points import parse_points
from tessera.sources.ratings import clean_ratings, ingest_films
from tessera.sources.tables import read_table, scan_text

# The film catalogue is broadcast only up to this many rows.
MAX_BROADCAST_FILMS = 1_000_000


def _ratings(spark, data_dir) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def _films(spark, data_dir) -> DataFrame:
    return ingest_films(read_table(spark, data_dir, "films"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prose lines written as gzip text and scanned back: one ``value`` per line."""
    out = job_folder(spark, "text_lines")
    lines = read_table(spark, data_dir, "book_lines").select(F.col("line").alias("value"))
    lines.write.mode("overwrite").option("compression", "gzip").option("lineSep", "\n").text(out)
    return scan_text(spark, out, line_sep="\n")


def scan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of the prose lines as a column of values: their number, their sum and the
    sum of the multiples of 7 among them."""
    ids = read_table(spark, data_dir, "book_lines").select(F.col("line_id").cast("long").alias("id"))
    return ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("id").alias("total"),
        F.sum(F.when(F.pmod("id", F.lit(7)) == 0, F.col("id")).otherwise(0)).alias("multiples_of_7"),
    )


def project_columns(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines")
    return lines.select(
        "line_id",
        F.length("line").alias("n_chars"),
        F.concat(F.col("line"), F.lit("s")).alias("plural"),
        (F.col("line_id") * 2).alias("twice_id"),
    )


def filter_rows(spark, data_dir):
    """Failed GET requests: a conjunction of predicates on parsed fields."""
    log = weblog.requests(spark, data_dir)
    return log.where((F.col("response_code") >= 400) & (F.col("method") == "GET")).select(
        "line_id", "host", "endpoint", "response_code"
    )


def explode_rows(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines")
    words = F.filter(F.split("line", " ", -1), lambda w: w != F.lit(""))
    return lines.select("line_id", F.posexplode(words).alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))


def sample_fixed(spark, data_dir):
    """100 ratings without replacement, by seeded hash order."""
    return hash_sample(_ratings(spark, data_dir).withColumn("key", F.concat_ws(":", "user_id", "film_id")), "key", 100, 7).drop("key")


def sample_with_replacement(spark, data_dir, n: int = 100, seed: int = 7):
    """``n`` draws with replacement: draw i picks row md5(seed:i) mod N of
    the rows numbered in (user, film) order; a row may appear several times."""
    ratings = _ratings(spark, data_dir)
    total = ratings.count()
    numbered = ordered_prefix(ratings, ["user_id", "film_id"], index_col="row")
    draw_hex = md5_prefix_hex(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 15)
    draws = spark.range(n).select(
        F.col("id").alias("draw"), F.pmod(F.conv(draw_hex, 16, 10).cast("bigint"), F.lit(max(total, 1))).alias("row")
    )
    return draws.join(numbered, "row").select("draw", "user_id", "film_id", "rating")


def split_dataset(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines").select("line_id")
    return hash_split(lines, F.concat(F.lit("42:"), F.col("line_id").cast("string")), (8, 1, 1), ("train", "validation", "test"))


def join_inner(spark, data_dir):
    return _ratings(spark, data_dir).join(_films(spark, data_dir), "film_id").select("user_id", "film_id", "title", "rating")


def join_left_default(spark, data_dir):
    counts = _ratings(spark, data_dir).groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    return _films(spark, data_dir).join(counts, "film_id", "left").select(
        "film_id", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_ratings")
    )


def join_anti(spark, data_dir):
    return _films(spark, data_dir).join(_ratings(spark, data_dir).select("film_id"), "film_id", "left_anti")


def join_broadcast(spark, data_dir):
    """Ratings joined to the film catalogue as a map-side lookup. The
    catalogue is broadcast only after checking its size."""
    films = _films(spark, data_dir)
    small = films.limit(MAX_BROADCAST_FILMS + 1).count() <= MAX_BROADCAST_FILMS
    side = F.broadcast(films) if small else films
    return _ratings(spark, data_dir).join(side, "film_id").select("user_id", "film_id", "title", "rating")


def agg_global(spark, data_dir):
    r = _ratings(spark, data_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
        F.avg("rating").alias("mean"),
    )


def agg_by_key(spark, data_dir):
    return weblog.requests(spark, data_dir).groupBy("host").agg(F.sum("content_size").alias("bytes"))


def agg_collect(spark, data_dir):
    """Per user, the sorted films rated; bounded by the film catalogue."""
    return _ratings(spark, data_dir).groupBy("user_id").agg(F.sort_array(F.collect_list("film_id")).alias("films"))


def agg_value_counts(spark, data_dir):
    return _ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def agg_distinct(spark, data_dir):
    return read_table(spark, data_dir, "ratings").select("user_id", "film_id").distinct()


def agg_vector(spark, data_dir):
    """Element-wise sum and mean of the song feature vectors."""
    pts = parse_points(read_table(spark, data_dir, "song_points")).good
    return (
        pts.select(F.posexplode("features").alias("pos", "v"))
        .groupBy(F.col("pos").cast("int").alias("pos"))
        .agg(F.sum("v").alias("sum"), F.avg("v").alias("mean"))
    )


def window_row_index(spark, data_dir):
    log = read_table(spark, data_dir, "access_log").select("line_id")
    return ordered_prefix(log, ["line_id"], index_col="idx")


def window_running_sum(spark, data_dir):
    log = weblog.requests(spark, data_dir).select("line_id", "content_size")
    run = ordered_prefix(log, ["line_id"], index_col=None, sum_cols=["content_size"])
    return run.select("line_id", "content_size", F.col("content_size_running").alias("bytes_so_far"))


def sort_rows(spark, data_dir):
    """Ratings in time order (ties by user, film) with their 1-based rank,
    sorted without a one-task window."""
    r = _ratings(spark, data_dir).select("user_id", "film_id", "rated_at")
    return ordered_prefix(r, ["rated_at", "user_id", "film_id"], index_col="idx").select(
        "user_id", "film_id", "rated_at", (F.col("idx") + 1).alias("rank")
    )


def top_k_hosts(spark, data_dir):
    bytes_ = agg_by_key(spark, data_dir)
    return top_k(bytes_, [F.col("bytes").desc(), F.col("host").asc()], 10)


def limit_rows(spark, data_dir):
    """The first 25 films by id; fewer when the catalogue is smaller."""
    return _films(spark, data_dir).orderBy("film_id").limit(25)


def union_all(spark, data_dir):
    recs = ingest_listings(read_table(spark, data_dir, "listings"))
    return recs.where(F.col("source") == "a").unionByName(recs.where(F.col("source") == "b"))


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's vectorised row function: characters per prose line."""
    lines = read_table(spark, data_dir, "book_lines")
    n_chars = custom.row_function(lambda s: s.str.len().astype("int64"), T.LongType())
    return lines.select("line_id", n_chars("line").alias("n_chars"))


def _distinct_words(rec):
    for w in sorted(set(rec["line"].lower().split())):
        yield (rec["line_id"], w)


def udf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's one-to-many function: each prose line's distinct lower-cased words."""
    lines = read_table(spark, data_dir, "book_lines").select("line_id", "line")
    return custom.table_function(lines, _distinct_words, "line_id long, word string")


def _count_and_largest(a, b):
    return [a[0] + b[0], max(a[1], b[1])]


def udf_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's associative merge per host: [requests, largest response]."""
    log = weblog.requests(spark, data_dir).select("host", F.array(F.lit(1).cast("long"), "content_size").alias("v"))
    folded = custom.merge_aggregate(log, ["host"], "v", _count_and_largest, "array<long>")
    return folded.select("host", F.col("v")[0].alias("requests"), F.col("v")[1].alias("largest"))


def _lines_and_chars(batches, pid):
    n = size = 0
    for pdf in batches:
        n += len(pdf)
        size += int(pdf["line"].str.len().sum())
    yield pd.DataFrame({"partition": [pid], "lines": [n], "chars": [size]})


def udf_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's per-partition function: lines and characters per partition of
    the raw log. Totals do not depend on the partitioning."""
    raw = read_table(spark, data_dir, "access_log")
    return custom.partition_function(raw, _lines_and_chars, "partition int, lines long, chars long")


def custom_function_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of each kind of caller-supplied function, as a long table
    ``(job, key, value)``: characters per prose line (row), lines holding
    each word (table), requests per host (aggregate) and lines per
    partition of the raw log (partition)."""
    rows = udf_scalar(spark, data_dir).select(
        F.lit("row").alias("job"), F.col("line_id").cast("string").alias("key"), F.col("n_chars").cast("double").alias("value")
    )
    table = udf_table(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("table").alias("job"), F.col("word").alias("key"), F.col("n").cast("double").alias("value")
    )
    agg = udf_aggregate(spark, data_dir).select(
        F.lit("aggregate").alias("job"), F.col("host").alias("key"), F.col("requests").cast("double").alias("value")
    )
    parts = udf_partitions(spark, data_dir).select(
        F.lit("partition").alias("job"), F.col("partition").cast("string").alias("key"), F.col("lines").cast("double").alias("value")
    )
    return rows.unionByName(table).unionByName(agg).unionByName(parts)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

_CLEAN = """
WITH cleaned AS (
  SELECT user_id, film_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, film_id
)
"""

SCAN_TEXT_LINES_SQL = "SELECT line AS value FROM book_lines"
SCAN_VALUES_SQL = """
SELECT count(*)::BIGINT AS n, sum(id)::BIGINT AS total, sum(CASE WHEN id % 7 = 0 THEN id ELSE 0 END)::BIGINT AS multiples_of_7
FROM (SELECT line_id AS id FROM book_lines)"""
PROJECT_COLUMNS_SQL = "SELECT line_id, length(line)::INTEGER AS n_chars, line || 's' AS plural, line_id * 2 AS twice_id FROM book_lines"
FILTER_ROWS_SQL = weblog.PARSED_REQUESTS_SQL + """
SELECT line_id, host, endpoint, response_code FROM requests WHERE response_code >= 400 AND method = 'GET'"""
EXPLODE_ROWS_SQL = """
SELECT line_id, (generate_subscripts(ws, 1) - 1)::INTEGER AS pos, unnest(ws) AS word
FROM (SELECT line_id, list_filter(string_split(line, ' '), lambda w: w <> '') AS ws FROM book_lines)"""
SAMPLE_FIXED_SQL = _CLEAN + """
SELECT user_id, film_id, rating, rated_at FROM cleaned
ORDER BY ('0x' || substr(md5('7:' || user_id || ':' || film_id), 1, 16))::UBIGINT, user_id || ':' || film_id LIMIT 100"""
SPLIT_DATASET_SQL = """
SELECT line_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT line_id, ('0x' || substr(md5('42:' || line_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM book_lines)"""
JOIN_INNER_SQL = _CLEAN + "SELECT c.user_id, c.film_id, f.title, c.rating FROM cleaned c JOIN films f USING (film_id)"
JOIN_BROADCAST_SQL = JOIN_INNER_SQL
JOIN_LEFT_DEFAULT_SQL = _CLEAN + """
SELECT f.film_id, f.title, coalesce(n, 0)::BIGINT AS n_ratings
FROM films f LEFT JOIN (SELECT film_id, count(*) AS n FROM cleaned GROUP BY 1) c USING (film_id)"""
JOIN_ANTI_SQL = _CLEAN + "SELECT film_id, title FROM films WHERE film_id NOT IN (SELECT film_id FROM cleaned)"
AGG_GLOBAL_SQL = _CLEAN + """
SELECT count(*)::BIGINT AS n, sum(rating) AS total, min(rating) AS min, max(rating) AS max, avg(rating) AS mean FROM cleaned"""
AGG_BY_KEY_SQL = weblog.PARSED_REQUESTS_SQL + "SELECT host, sum(content_size)::BIGINT AS bytes FROM requests GROUP BY 1"
AGG_COLLECT_SQL = _CLEAN + "SELECT user_id, list_sort(list(film_id)) AS films FROM cleaned GROUP BY 1"
AGG_VALUE_COUNTS_SQL = _CLEAN + "SELECT rating, count(*)::BIGINT AS n FROM cleaned GROUP BY 1"
AGG_DISTINCT_SQL = "SELECT DISTINCT user_id, film_id FROM ratings"
WINDOW_ROW_INDEX_SQL = "SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS idx FROM access_log"
WINDOW_RUNNING_SUM_SQL = weblog.PARSED_REQUESTS_SQL + """
SELECT line_id, content_size, sum(content_size) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS bytes_so_far
FROM requests"""
SORT_ROWS_SQL = _CLEAN + """
SELECT user_id, film_id, rated_at, row_number() OVER (ORDER BY rated_at, user_id, film_id)::BIGINT AS rank FROM cleaned"""
TOP_K_HOSTS_SQL = weblog.PARSED_REQUESTS_SQL + """
SELECT host, bytes, row_number() OVER (ORDER BY bytes DESC, host)::INTEGER AS rank
FROM (SELECT host, sum(content_size)::BIGINT AS bytes FROM requests GROUP BY 1) ORDER BY bytes DESC, host LIMIT 10"""
LIMIT_ROWS_SQL = "SELECT film_id, title FROM films ORDER BY film_id LIMIT 25"
UNION_ALL_SQL = """
SELECT record_id, any_value(source) AS source,
       any_value(coalesce(title, '') || ' ' || coalesce(description, '') || ' ' || coalesce(manufacturer, '')) AS text
FROM listings GROUP BY record_id"""
UDF_SCALAR_SQL = "SELECT line_id, length(line)::BIGINT AS n_chars FROM book_lines"
UDF_AGGREGATE_SQL = weblog.PARSED_REQUESTS_SQL + """
SELECT host, count(*)::BIGINT AS requests, max(content_size)::BIGINT AS largest FROM requests GROUP BY 1"""
