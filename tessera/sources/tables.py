"""Table access and the shape every parser returns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Parsed:
    """Result of parsing raw records: typed rows and the quarantined raw rows.

    ``good`` and ``bad`` are two filters over the ``tagged`` rows, which hold the columns of
    both, so every input row lands in exactly one of them.
    """

    good: DataFrame
    bad: DataFrame
    tagged: DataFrame

    @classmethod
    def split(cls, rows: DataFrame, good: Mapping[str, str | Column], bad: Sequence[str]) -> "Parsed":
        """Divide rows by their flag ``ok``. ``good`` gives the typed columns, which are only
        evaluated for good rows, and ``bad`` names the raw ones."""
        typed = [(F.col(c) if isinstance(c, str) else F.when(F.col("ok"), c)).alias(name) for name, c in good.items()]
        tagged = rows.select("ok", *typed, *(F.when(~F.col("ok"), F.col(c)).alias(c) for c in bad if c not in good))
        return cls(tagged.where("ok").select(*good), tagged.where(~F.col("ok")).select(*bad), tagged)

    def write(self, out_dir: str) -> "Parsed":
        """Write both kinds of rows to ``out_dir``, which must not exist yet, in one pass
        with a folder for each; return them as read back from the files."""
        self.tagged.write.partitionBy("ok").parquet(out_dir)
        tagged = self.tagged.sparkSession.read.schema(self.tagged.schema).parquet(out_dir)
        return Parsed(tagged.where("ok").select(*self.good.columns), tagged.where(~F.col("ok")).select(*self.bad.columns), tagged)

    def counts(self) -> DataFrame:
        """Rows per outcome: ``status`` ('good' or 'bad'), ``n``."""
        return self.tagged.groupBy(F.when(F.col("ok"), "good").otherwise("bad").alias("status")).agg(F.count(F.lit(1)).alias("n"))


def parse_barrier() -> "F.Column":
    """A cheap nondeterministic column for a parser's tagging projection.

    The optimizer pushes a filter through a projection only when every
    column of it is deterministic. Without this column the ``ok`` filter is
    pushed below the projection with the parse expressions inlined into it:
    the regex runs once per reference, and before the rows are spread over
    the cores.
    """
    return F.spark_partition_id().alias("__task")


def guard_ok(tagged: DataFrame, ok: str = "ok") -> DataFrame:
    """Tie the ``ok`` flag to the barrier column (always true), so the
    barrier stays referenced and is not pruned away before the filter."""
    return tagged.withColumn(ok, F.col(ok) & (F.col("__task") >= 0)).drop("__task")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_text(spark: SparkSession, path: str, partitions: int | None = None, line_sep: str | None = None) -> DataFrame:
    """Text files (plain or compressed) as one ``value`` row per line.

    By default any of \\n, \\r and \\r\\n ends a line; ``line_sep`` fixes one
    separator so that other control characters stay inside lines."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    df = reader.text(path)
    return df.repartition(partitions) if partitions else df


def scan_values(spark: SparkSession, start: int, end: int | None = None, step: int = 1, partitions: int | None = None) -> DataFrame:
    """An ``id`` column over a numeric range, generated on the executors."""
    if end is None:
        start, end = 0, start
    return spark.range(start, end, step, numPartitions=partitions)
