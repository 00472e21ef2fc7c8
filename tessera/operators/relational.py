"""General relational building blocks: ranked top-k, seeded hash splits and
samples, and global order-dependent columns (row index, running sums).

Global order is the hard case on a cluster: an unpartitioned window runs in
one task. ``ordered_prefix`` instead range-partitions on the sort key, numbers
and sums rows inside each partition, and adds each partition's offset from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_prefix_hex, md5_unit
from tessera.session import work_root


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, with ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    k-row merge, so no full sort happens; the rank window then sees k rows.
    """
    cols = _as_cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def hash_split(
    df: DataFrame,
    key_text: Column,
    weights: Sequence[float],
    names: Sequence[str],
    split_col: str = "split",
) -> DataFrame:
    """Assign each row to a named part by a seeded MD5 of its key.

    ``key_text`` is the seeded text to hash (for example ``'42:' || id``).
    ``u`` in [0, 1) comes from the first 8 hex digits; the row goes to the
    first part whose cumulative normalised weight exceeds ``u``. Parts are
    disjoint and complete, and independent of partitioning.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("one weight per part name")
    total = float(sum(weights))
    u = md5_unit(key_text)
    expr = None
    cum = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        cum += w / total
        expr = F.when(u < F.lit(cum), F.lit(name)) if expr is None else expr.when(u < F.lit(cum), F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(split_col, last if expr is None else expr.otherwise(last))


def hash_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """A fixed-size sample without replacement: the ``n`` rows whose
    ``md5(seed:key)`` has the smallest leading 64 bits, ties by key.

    Sixteen lower-case hex digits order as their unsigned value, so the
    comparison needs no 64-bit unsigned arithmetic. Planned as a top-k.
    """
    draw = md5_prefix_hex(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 16)
    return df.withColumn("__draw", draw).orderBy("__draw", key).limit(n).drop("__draw")


def ordered_prefix(
    df: DataFrame,
    order: Sequence[str],
    *,
    index_col: str | None = "idx",
    sum_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row under ``order`` and, for each
    column in ``sum_cols``, its inclusive running sum ``<col>_running``.

    The order must be total (unique keys). Rows are range-partitioned on it,
    into ``partitions`` ranges or the session's number of shuffle partitions,
    numbered inside each, and shifted by the counts and sums of all earlier
    ranges. Sums of whole numbers are whole and exact; a null adds nothing.
    """
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # Row ids count up within a partition and hold its number above their lower 33 bits.
    numbered = ranged.sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    # Range bounds come from sampling, so two evaluations of the exchange may
    # cut the data differently. The numbered rows are saved once to the shared
    # checkpoint folder and both the offsets and the output read them.
    numbered = numbered.select("*", F.shiftright("__id", 33).alias("__pid")).checkpoint(eager=True)

    totals = numbered.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"__s_{c}") for c in sum_cols]
    )
    # One row per range, so neither this window nor the broadcast grows with the rows.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    offsets = totals.select("__pid", earlier("__n").alias("__off_n"), *[earlier(f"__s_{c}").alias(f"__off_{c}") for c in sum_cols])
    joined = numbered.join(F.broadcast(offsets), "__pid")
    out = [F.col(c) for c in df.columns]
    if index_col:
        out.append((F.col("__off_n") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))).alias(index_col))
    within = Window.partitionBy("__pid").orderBy("__id").rowsBetween(Window.unboundedPreceding, 0)
    out += [(F.col(f"__off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_running") for c in sum_cols]
    return joined.select(*out)
