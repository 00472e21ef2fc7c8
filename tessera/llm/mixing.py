"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents, in a seeded random order, are one long run of words
cut into blocks of equal length. Golden-ratio points mapped through the
cumulative shares of the sources say which source fills each slot of the mix,
and a source's k-th slot takes its k-th block. So every stretch of the mix
holds the sources in nearly their target shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_root
from tessera.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input.
SHARE = 1.5
#: Most times that a source, and so any document, may be repeated.
MAX_EPOCHS = 2
BLOCK_WORDS = 2048
#: Documents per sorted group and slots per numbered chunk.
GROUP_ROWS = 500_000
CHUNK_SLOTS = 65_536
#: Source tables up to this many rows are sent to every executor.
MAX_BROADCAST_SOURCES = 100_000
#: 2**31 and the odd number nearest to 2**31 divided by the golden ratio.
PERIOD, STEP = 1 << 31, 1_327_217_885
CELLS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space and ASCII tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``source_key``, ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on and share
    ``SHARE`` times all words. A target stops at ``MAX_EPOCHS`` times its
    source's size; what it cannot take goes to the others by weight. That is
    one common rate per weight, found where the capped sources end.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    rated = (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(ordered) - 1) % len(WEIGHTS)))
        .withColumn("cap", F.col("source_size") * float(MAX_EPOCHS))
        .withColumn("rate", F.col("cap") / F.col("weight"))
    )
    by_rate = Window.orderBy("rate", "source_key")
    before, onward = by_rate.rowsBetween(Window.unboundedPreceding, -1), by_rate.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    return (
        rated.withColumn("left", F.sum("source_size").over(every) * SHARE - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("common", F.col("left") / F.sum("weight").over(onward))
        .withColumn("common", F.max(F.when(F.col("common") <= F.col("rate"), F.col("common"))).over(every))
        .select("source_key", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.lit(0.0))).alias("target"))
    )


def _running(df: DataFrame, keys: list[str], part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Exclusive running sum of ``value`` per ``keys`` in order of ``part`` and
    ``order``: sums within (keys, part) plus the totals of the earlier parts."""
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, part).agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, part, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
    summed = df.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, [*keys, part]).withColumn(name, F.col("__start") + F.col("__within")).drop("__start", "__within")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_key``, ``block`` and how many ``words``
    of the block the slot takes (all but for a source's last slot)."""
    spark = targets.sparkSession
    size, quota = F.col("source_size"), F.round("target").cast("long")
    shares = targets.where(quota > 0).select(
        "source_key",
        size,
        quota.alias("quota"),
        F.ceil(size / block_words).alias("blocks"),
        (F.floor(quota / size) * F.ceil(size / block_words) + F.ceil((quota % size) / block_words)).alias("slots"),
    )
    edges = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.withColumn("hi", F.sum("slots").over(edges)).withColumn("lo", F.col("hi") - F.col("slots")).checkpoint()
    sources, total = shares.agg(F.count(F.lit(1)), F.coalesce(F.max("hi"), F.lit(0))).first()
    small = F.broadcast if sources <= MAX_BROADCAST_SOURCES else lambda df: df

    cell = lambda place: F.floor(place * CELLS / max(total, 1))
    cells = shares.select("source_key", "lo", "hi", F.explode(F.sequence(cell(F.col("lo")), cell(F.col("hi")))).alias("cell"))
    points = spark.range(total).select(
        F.col("id").alias("slot"), (F.col("id") % PERIOD * STEP % PERIOD / float(PERIOD) * total).alias("place")
    )
    drawn = (
        points.withColumn("cell", cell(F.col("place")))
        .join(small(cells), "cell")
        .where("lo <= place and place < hi")
        .select("slot", "source_key", F.floor(F.col("slot") / CHUNK_SLOTS).alias("chunk"))
    )
    ranked = _running(drawn, ["source_key"], "chunk", ["slot"], F.lit(1), "rank").select("slot", "source_key", "rank")
    # The points give each source its slots up to a few; those follow at the end.
    given = ranked.groupBy("source_key").agg(F.count(F.lit(1)).alias("given"))
    short = (
        shares.join(given, "source_key", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < slots")
        .select((F.lit(total) + F.col("lo")).alias("slot"), "source_key", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
    )
    start = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.col("rank") % F.col("blocks") * block_words
    return (
        ranked.unionByName(short)
        .join(small(shares), "source_key")
        .where("rank < slots")
        .select("slot", "source_key", (F.col("rank") % F.col("blocks")).alias("block"), F.least(F.lit(block_words), F.col("quota") - start).alias("words"))
    )


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` (its source's),
    ``taken`` and ``text_hash``, one row for each input row. A document may be cut by
    the end of a block or of its source's share; none is taken more than
    ``MAX_EPOCHS`` times. A null source is a source of its own, a null text has
    no words and is never taken. The result depends on the rows alone, not on
    their partitions. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    name = F.col(source).cast("string")
    rows = docs.select(
        F.col(key).alias("__key"),
        F.when(name.isNull(), "-").otherwise(F.concat(F.lit("+"), name)).alias("source_key"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(text).isNull(), text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("source_key") != "-", F.expr("substring(source_key, 2)")))
    targets = source_targets(named).checkpoint()
    n_rows, n_sources = rows.count(), targets.count()
    small = F.broadcast if n_sources <= MAX_BROADCAST_SOURCES else lambda df: df

    groups = max(16, n_rows // GROUP_ROWS)
    shuffled = rows.withColumn("order", F.xxhash64("__key", "text_hash", F.lit("mix"))).withColumn("part", F.pmod("order", F.lit(groups)))
    laid = _running(shuffled, ["source_key"], "part", ["order", "row"], F.col("size"), "start")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = laid.where("size > 0").select("row", "source_key", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    # A block's words from its start on are taken, up to the slot's share.
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    taken = (
        pieces.join(schedule(targets, block_words), ["source_key", "block"])
        .groupBy("row")
        .agg(F.sum(F.greatest(high - low, F.lit(0))).alias("taken"))
    )
    return (
        rows.join(taken, "row", "left")
        .join(small(targets), "source_key")
        .select(F.col("__key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "text_hash")
    )


def mixed_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    A document that a block's end cuts is rounded to whole copies. Repeated
    rows share what the mix takes of them evenly.
    """
    copies = (
        mix(docs, key=key, text=text, source=source)
        .where("taken > 0")
        .groupBy(F.col(key).alias("__key"), "text_hash")
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("__copies"))
        .where("__copies > 0")
        .withColumnRenamed("text_hash", "__hash")
    )
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(F.col(text).isNull(), text) == F.col("__hash"))
    return docs.join(copies, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*[docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix(read_table(spark, data_dir, "documents"))
