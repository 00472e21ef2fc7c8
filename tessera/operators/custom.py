"""Running caller-supplied Python logic over a table, Arrow-batched.

These are the escape hatches for logic that has no column expression:
a vectorised row function, a one-to-many table function, an associative
merge used as an aggregate, and a per-partition function. Built-in column
expressions stay faster; use these only where they cannot express the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type

from tessera.session import ship_package

# Salt values of the first aggregation level; one hot key is split this many ways.
AGGREGATE_SALTS = 16


def row_function(fn: Callable[..., pd.Series], returns: T.DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised function of pandas Series as a column function; use it
    in ``select`` as a projection or in ``where`` as a predicate."""
    return pandas_udf(fn, returns)


def table_function(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row, from ``fn(row_as_dict)``."""
    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def merge_aggregate(
    df: DataFrame,
    keys: list[str],
    value: str,
    merge: Callable,
    returns: T.DataType | str,
    salts: int = AGGREGATE_SALTS,
) -> DataFrame:
    """Fold the ``value`` column per key with an associative, commutative
    ``merge(a, b)``; ``returns`` is a scalar or array type, also that of ``value``.

    Rows are folded in three levels: per key within each Arrow batch, before anything is
    shuffled; per key and salt, which spreads the tasks' results over ``salts`` groups; and per
    key. The shuffled rows are sorted, so that a task takes them in batches, however many keys
    there are, and no group has to fit into memory.
    """
    ship_package(df.sparkSession)
    value_type = returns if isinstance(returns, T.DataType) else T._parse_datatype_string(returns)
    # -0.0 and 0.0 are one key.
    plain = [F.when(F.col(k) == 0, F.lit(0).cast(t)).otherwise(F.col(k)).alias(k) if isinstance(t := df.schema[k].dataType, T.FractionalType) else F.col(k) for k in keys]
    rows = df.select(*plain, F.col(value).cast(value_type).alias(value))

    def fold(batch: pa.RecordBatch) -> pa.RecordBatch:
        first: dict[str, int] = {}
        merged: list = []
        row_keys = zip(*[batch.column(k).to_pylist() for k in keys]) if keys else [()] * batch.num_rows
        places: list[int] = []
        for i, (key, v) in enumerate(zip(row_keys, batch.column(value).to_pylist())):
            at = first.setdefault(repr(key), len(merged))
            if at == len(merged):
                merged.append(v)
                places.append(i)
            else:
                merged[at] = merge(merged[at], v)
        kept = [batch.column(k).take(pa.array(places, pa.int64())) for k in keys]
        return pa.RecordBatch.from_arrays([*kept, pa.array(merged, to_arrow_type(value_type))], [*keys, value])

    def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[pa.RecordBatch] = []  # the newest key may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                done = fold(batch)
                if last:
                    done = fold(pa.Table.from_batches([*last, done.cast(last[0].schema)]).combine_chunks().to_batches()[0])
                yield done.slice(0, done.num_rows - 1)
                last = [done.slice(done.num_rows - 1)]
        yield from last

    def fold_groups(partial: DataFrame, *by: str) -> DataFrame:
        together = partial.repartition(*by).sortWithinPartitions(*by) if by else partial.coalesce(1)
        return together.select(*keys, value).mapInArrow(fold_sorted, rows.schema)

    partial = rows.mapInArrow(lambda batches: map(fold, batches), rows.schema)
    salted = partial.withColumn("__salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    return fold_groups(fold_groups(salted, *keys, "__salt"), *keys)


def partition_function(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame], int], Iterator[pd.DataFrame]], schema: T.StructType | str
) -> DataFrame:
    """``fn(batches, partition_id)`` over each partition's Arrow batches."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(batches, TaskContext.get().partitionId())

    return df.mapInPandas(run, schema)
