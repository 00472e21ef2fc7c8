"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours.
A size-weighted sample of keys gives the quantile boundaries that cut this
order into ranges; each range is measured exactly and the running byte count
places every record, so a range that holds the end of a shard, or more than a
whole shard, is subdivided at the record where the count passes the end. Large
groups of equal texts are first given to shards whole, and all else fills the
room that they leave.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.sources.tables import read_table

#: Bytes that every record costs beside its text.
RECORD_BYTES = 8
#: Sampled keys per range; more samples make ranges more even.
SAMPLES_PER_RANGE = 24
#: Ranges are sized for this many records, so that one task sorts a bounded block.
ROWS_PER_RANGE = 1_000_000
#: Fewest ranges for each shard.
RANGES_PER_SHARD = 16
#: Groups of equal texts above this share of a shard are given to shards first. There
#: are fewer than ``shards / LARGE_GROUP`` of them.
LARGE_GROUP = 0.01


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null counts as none) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_BYTES)


def _splitters(records: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Boundaries of about ``ranges`` ranges of equal bytes, as (group, tie) keys.

    A record is drawn with a probability in proportion to its size and counts
    for the bytes it stands for. The sample has ``ranges * SAMPLES_PER_RANGE``
    rows on average whatever the input's size.
    """
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1.0)
    draw = F.pmod(F.xxhash64("tie", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = records.where(draw * step < F.col("size")).select(
        "group", "tie", F.greatest(F.col("size").cast("double"), F.lit(step)).alias("weight")
    )
    before = Window.orderBy("group", "tie").rowsBetween(Window.unboundedPreceding, -1)
    width = total / ranges
    cells = (
        sample.withColumn("cell", F.floor(F.coalesce(F.sum("weight").over(before), F.lit(0.0)) / width))
        .groupBy("cell")
        .agg(F.min(F.struct("group", "tie")).alias("key"), F.min("group").alias("first"), F.max("group").alias("last"))
        .orderBy("cell")
        .collect()
    )
    # A boundary falls between two groups, but inside a group that fills whole ranges.
    lowest = -(1 << 63)
    return sorted({(r.key.group, r.key.tie if r.first == r.last else lowest) for r in cells[1:]})


def _range_of(bounds: list[tuple[int, int]]) -> Column:
    """Number of boundaries at or below a record's key: first among every
    k-th boundary, then among the k that follow it."""
    if not bounds:
        return F.lit(0)
    k = max(int(len(bounds) ** 0.5), 1)
    blocks = [bounds[i : i + k] for i in range(0, len(bounds), k)]
    literal = lambda keys: "array(" + ",".join(f"named_struct('group',{_long(g)},'tie',{_long(t)})" for g, t in keys) + ")"
    heads = F.expr(literal([b[0] for b in blocks]))
    inner = F.expr("array(" + ",".join(literal(b) for b in blocks) + ")")
    key = F.struct("group", "tie")
    block = F.size(F.filter(heads, lambda b: b <= key))
    within = F.size(F.filter(F.get(inner, block - 1), lambda b: b <= key))
    return F.when(block == 0, F.lit(0)).otherwise((block - 1) * k + within)


def _long(value: int) -> str:
    return "(-9223372036854775807L - 1L)" if value == -(1 << 63) else f"{value}L"


def _homes(records: DataFrame, shards: int, target: float) -> tuple[DataFrame, list[float]]:
    """Shards of the large groups, the largest first, each where it leaves the least room, and
    the room left in every shard. Groups that fit nowhere have to be divided and get none."""
    sums = records.groupBy("group").agg(F.sum("size").alias("bytes"))
    large = sums.where((F.col("bytes") > LARGE_GROUP * target) & (F.col("bytes") <= target))
    rooms = [(target, shard) for shard in range(shards)]
    homes = ["(CAST(NULL AS BIGINT), CAST(NULL AS INT))"]
    for group, size in large.orderBy(F.desc("bytes"), "group").collect():
        if (at := bisect_left(rooms, (size, -1))) < shards:
            room, shard = rooms.pop(at)
            insort(rooms, (room - size, shard))
            homes.append(f"({_long(group)}, {shard})")
    table = records.sparkSession.sql(f"SELECT * FROM VALUES {', '.join(homes)} AS homes(`group`, home)")
    return table, [room for room, _ in sorted(rooms, key=lambda r: r[1])]


#: What sharding adds to a record's key.
COLUMNS = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_by_bytes(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Place every record in one of ``shards`` shards of near-equal bytes.

    Returns ``key``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` (the
    record's place in its shard, gapless from 0), ``grown_shard`` (null: growing
    moves records between all shards) and the columns named in ``carry``.

    Equal texts stay in one shard unless they hold more bytes than a shard, or than
    any shard has left beside other large groups; only such groups are divided. Null
    texts are a group of their own. Repeated rows get a slot each. An empty
    input gives an empty result. Columns of the input beyond those named are
    ignored, so their names cannot clash.
    """
    body = F.col(text)
    # Saved by column: only the last pass below reads what is carried.
    records = saved(docs.select(
        F.col(key).alias("__key"),
        record_size(body).alias("size"),
        F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(body.isNull(), body).alias("group"),
        F.xxhash64(F.col(key), body.isNull()).alias("tie"),
        F.struct(*[F.col(c) for c in carry]).alias("__carried") if carry else F.lit(None).cast("int").alias("__carried"),
    ))
    rows, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = shards * max(RANGES_PER_SHARD, -(-rows // (shards * ROWS_PER_RANGE)))
    target = max(total / shards, 1.0)
    homes, rooms = _homes(records, shards, target)
    ranged = (
        records.withColumn("range", _range_of(_splitters(records, total, ranges) if rows else []))
        .join(F.broadcast(homes), "group", "left")
        .withColumn("loose", F.when(F.col("home").isNull(), F.col("size")).otherwise(0))
    )

    # One row per range: a few hundred per shard at most. Its records without a home
    # go to the shard where it starts, and to the next ones after each end in it.
    measured = ranged.groupBy("range").agg(F.sum("loose").alias("bytes"))
    until = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.array(*[F.lit(end) for end in list(accumulate(rooms))[:-1]]).cast("array<double>")
    starts = (
        measured.select("range", F.sum("bytes").over(until).alias("range_end"), (F.sum("bytes").over(until) - F.col("bytes")).alias("range_start"))
        .withColumn("first_shard", F.size(F.filter(ends, lambda e: e <= F.col("range_start"))))
        .withColumn("ends", F.filter(ends, lambda e: (e > F.col("range_start")) & (e <= F.col("range_end"))))
        .drop("range_end")
    )

    in_range = Window.partitionBy("range").orderBy("group", "tie")
    group = Window.partitionBy("range", "group")
    whole = F.col("group_bytes") <= LARGE_GROUP * target
    placed = (
        ranged.join(F.broadcast(starts), "range")
        .withColumn("end", F.sum("loose").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("group_bytes", F.sum("loose").over(group))
        .withColumn("group_end", F.max("end").over(group))
        .withColumn(
            "middle",
            F.col("range_start")
            + F.when(whole, F.col("group_end") - F.col("group_bytes") / 2).otherwise(F.col("end") - F.col("size") / 2),
        )
        .withColumn("shard", F.coalesce("home", F.col("first_shard") + F.size(F.filter("ends", lambda e: e <= F.col("middle")))).cast("int"))
    )
    # A range's records of one shard are consecutive: number them there, and add
    # how many records of the shard lie in earlier ranges.
    placed = placed.withColumn("at", F.row_number().over(Window.partitionBy("range", "shard").orderBy("group", "tie")) - 1)
    counted = placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), ["shard", "range"]).select(
        F.col("__key").alias(key),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("offset") + F.col("at")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *[F.col("__carried")[c].alias(c) for c in carry],
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"), 24)
