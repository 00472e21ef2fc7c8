"""Streaming ingestion and running reports over an access log arriving as files.

``source`` is a folder of Parquet files of ``(line_id, line)`` (or one such
file); ``state_dir`` holds the checkpoint and outputs and must be the same
folder across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.access_log import REQUEST_COLUMNS, tag_access_log
from tessera.streaming.files import read_appended, read_version, run_to_end, stream_source, write_version

LINES_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("client_identd", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
    ]
)
COUNTS_SCHEMA = T.StructType([T.StructField("response_code", T.IntegerType()), T.StructField("n", T.LongType())])
DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("hosts", T.LongType())])


def ingest_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, once: bool = False
) -> None:
    """Append good requests to ``state_dir/requests`` and bad lines to
    ``state_dir/quarantine``, one overwrite folder per micro-batch."""
    lines = stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_access_log(batch).persist()
        write_version(tagged.where("ok").select(*REQUEST_COLUMNS), f"{state_dir}/requests", batch_id)
        write_version(tagged.where(~F.col("ok")).select("line_id", "line"), f"{state_dir}/quarantine", batch_id)
        tagged.unpersist()

    run_to_end(lines, write, f"{state_dir}/checkpoint", once=once)


def ingested_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_appended(spark, f"{state_dir}/requests", REQUEST_SCHEMA)


def ingested_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_appended(spark, f"{state_dir}/quarantine", LINES_SCHEMA)


def _good(stream: DataFrame) -> DataFrame:
    return tag_access_log(stream).where("ok")


def status_counts_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, once: bool = False
) -> None:
    """Running request counts per response code, kept in the state store and
    written in full after every batch (one row per distinct code)."""
    counts = _good(stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger)).groupBy("response_code").agg(
        F.count(F.lit(1)).alias("n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("response_code", "n"), f"{state_dir}/counts", batch_id)

    run_to_end(counts, write, f"{state_dir}/checkpoint", output_mode="complete", once=once)


def current_status_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = read_version(spark, f"{state_dir}/counts", COUNTS_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], COUNTS_SCHEMA)


def daily_hosts_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, once: bool = False
) -> None:
    """Distinct hosts per day with no lateness cut-off: (day, host) pairs are
    deduplicated in the state store, so a line hours late still counts for
    its own day. State grows with distinct (day, host) pairs, not lines."""
    good = _good(stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger))
    pairs = good.select(F.to_date("date_time").alias("day"), "host").dropDuplicates(["day", "host"])
    daily = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("hosts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("day", "hosts"), f"{state_dir}/daily", batch_id)

    run_to_end(daily, write, f"{state_dir}/checkpoint", output_mode="complete", once=once)


def current_daily_hosts(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = read_version(spark, f"{state_dir}/daily", DAILY_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], DAILY_SCHEMA)
