"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder

#: Lets Spark remove a query's shuffle files as soon as the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame) -> DataFrame:
    """Write a table once and read it back. Unlike a checkpoint the result has a
    plan of its own, which keeps loops from building on all earlier rounds, and
    a known size, so that small tables are joined by broadcast. What was shuffled
    for it is no longer needed then and leaves the executors' disks."""
    spark = df.sparkSession
    path, before = job_folder(spark, "llm"), spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` has written, once nothing will read them again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


#: Key lists up to this many rows are sent to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def keys_beside(df: DataFrame) -> DataFrame:
    """A saved list of keys for joining with long texts: broadcast if it is small
    enough, so that the texts need not be shuffled."""
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= MAX_BROADCAST_ROWS else kept
