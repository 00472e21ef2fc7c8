"""File-stream sources and batch-versioned outputs shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a folder, or over one Parquet file.

    New files dropped into the folder are picked up in later micro-batches;
    ``max_files_per_trigger`` bounds the size of one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A one-file pattern: the bracketed last character makes it a glob.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder was committed (has ``_SUCCESS``)."""
    fs, hroot = _fs_path(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of every committed batch folder: the rows an append job wrote."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` if given), or None."""
    ids = [i for i in committed_batches(spark, root) if before is None or i < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(batch_folder(root, ids[-1]))


def run_to_end(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    once: bool = False,
) -> None:
    """Process everything available now (or a single batch with ``once``) and stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def sum_versions(previous: DataFrame | None, delta: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Running totals: the previous version plus this batch's per-key sums."""
    if previous is None:
        return delta
    both = previous.select(key, *cols).unionByName(delta.select(key, *cols))
    return both.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])
