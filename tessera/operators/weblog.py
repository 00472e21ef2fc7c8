"""Reports over parsed access-log requests.

Every function takes the request table of ``sources.access_log`` (copies of a
line under other ids count as separate requests) and returns a small
DataFrame. Counts use built-in aggregates, so each plan is a partial
aggregate, one exchange on the grouping key and a final aggregate; a host
that sends a large share of the traffic is absorbed by the partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import top_k

NOT_FOUND = 404
OK = 200


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("date_time"))


def size_stats(log: DataFrame) -> DataFrame:
    """avg_size (sum div count), min_size, max_size of content_size."""
    agg = log.agg(
        F.sum("content_size").alias("s"),
        F.count(F.lit(1)).alias("c"),
        F.min("content_size").alias("min_size"),
        F.max("content_size").alias("max_size"),
    )
    return agg.select(
        F.when(F.col("c") > 0, F.expr("s div c")).cast("bigint").alias("avg_size"),
        "min_size",
        "max_size",
    )


def status_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def status_share(log: DataFrame) -> DataFrame:
    """Share of all requests per response code. The total comes from a window
    over the grouped result, which has one row per distinct code."""
    counts = status_counts(log)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("response_code", (F.col("n") / total).alias("share"))


def frequent_hosts(log: DataFrame, more_than: int = 10) -> DataFrame:
    return (
        log.groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
    )


def endpoint_hits(log: DataFrame) -> DataFrame:
    return log.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))


def top_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    return top_k(endpoint_hits(log), [F.col("n").desc(), F.col("endpoint").asc()], k)


def top_error_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    """Endpoints by requests answered with any code but 200 (redirects count)."""
    errors = log.where(F.col("response_code") != OK)
    return top_k(endpoint_hits(errors), [F.col("n").desc(), F.col("endpoint").asc()], k)


def unique_hosts(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("host").alias("n"))


def approx_unique_hosts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; ``rsd`` 0.01 keeps the error within 5% with
    well over 95% probability, with a fixed-size sketch per task."""
    return log.agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("n"))


def daily_hosts(log: DataFrame) -> DataFrame:
    """Distinct hosts per calendar day of the written clock time."""
    return _day(log).groupBy("day").agg(F.count_distinct("host").alias("hosts"))


def approx_daily_hosts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _day(log).groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts"))


def host_retention(log: DataFrame) -> DataFrame:
    """Of the hosts first seen on a day, how many sent a request so many days later.

    Each host is first reduced to its distinct days, so a busy one has few rows. All hosts
    of a first day were there on that day, so its count is the largest and the whole.
    """
    days = _day(log).select("host", "day").distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("host")))
    counts = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("hosts"))
    return counts.withColumn("share", F.col("hosts") / F.max("hosts").over(Window.partitionBy("first_day")))


def daily_requests_per_host(log: DataFrame) -> DataFrame:
    """Requests div distinct hosts per day, computed in one aggregate."""
    agg = _day(log).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")
    )
    return agg.select("day", F.expr("requests div hosts").cast("bigint").alias("avg_requests"))


def not_found(log: DataFrame) -> DataFrame:
    return log.where(F.col("response_code") == NOT_FOUND)


def not_found_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count_if(F.col("response_code") == NOT_FOUND).cast("bigint").alias("n"))


def not_found_endpoints(log: DataFrame) -> DataFrame:
    return not_found(log).select("endpoint").distinct()


def not_found_top_endpoints(log: DataFrame, k: int = 20) -> DataFrame:
    return top_k(endpoint_hits(not_found(log)), [F.col("n").desc(), F.col("endpoint").asc()], k)


def not_found_top_hosts(log: DataFrame, k: int = 25) -> DataFrame:
    counts = not_found(log).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("host").asc()], k)


def not_found_by_day(log: DataFrame) -> DataFrame:
    return _day(not_found(log)).groupBy("day").agg(F.count(F.lit(1)).alias("n"))


def not_found_top_days(log: DataFrame, k: int = 5) -> DataFrame:
    return top_k(not_found_by_day(log), [F.col("n").desc(), F.col("day").asc()], k)


def not_found_by_hour(log: DataFrame) -> DataFrame:
    return (
        not_found(log)
        .groupBy(F.hour("date_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hourly_requests(log: DataFrame) -> DataFrame:
    return log.groupBy(F.hour("date_time").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def host_visits(log: DataFrame) -> DataFrame:
    """Runs of a host's requests in which each comes at most 30 minutes after the one before.

    A host's requests of one half hour always belong to one visit. They are summed up
    first, so a host has no more rows than half hours, however busy it is, and only
    these are put in order.
    """
    half_hour = F.date_diff(F.to_date("date_time"), F.lit("1970-01-01")) * 48 + F.hour("date_time") * 2 + F.floor(F.minute("date_time") / 30)
    parts = (
        log.groupBy("host", half_hour.alias("slot"), "endpoint")
        .agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("bytes"))
        .checkpoint(eager=True)
    )
    slots = parts.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause > F.expr("INTERVAL 30 MINUTES")), F.col("first")))
    visits = starts.select("host", "slot", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))
    return parts.join(visits, ["host", "slot"]).groupBy("host", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_requests"), F.count_distinct("endpoint").alias("n_endpoints"), F.sum("bytes").alias("bytes")
    )
