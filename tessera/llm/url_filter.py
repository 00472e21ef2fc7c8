"""URL rules behind a blocked Bloom filter.

Listed entries are canonical URLs: a host and the start of a path. Every URL
has few keys under which an entry could list it: each suffix of its host with
each listed length of path. A blocked Bloom filter over the listed keys passes
possible hits; an exact hash join with the list removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Bits of the filter per listed entry.
BITS_PER_ENTRY = 16
#: Bits set for each entry, all within one 64-bit block.
HASHES = 4
#: Most 64-bit blocks of the filter (16 MB). A longer list makes the filter
#: fuller, which passes more false positives on to the exact join.
MAX_BLOCKS = 1 << 21
#: Lists up to this many entries are sent to every executor.
MAX_BROADCAST_ENTRIES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdicts by host and start of path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """Host after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def apply_rules(urls: DataFrame, rules: DataFrame, *, url: str = "url", carry: tuple[str, ...] = (), default: str = "allow") -> DataFrame:
    """Judge every row of ``urls`` by the longest rule that fits it.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's. Returns the
    ``carry`` columns, ``host``, ``path``, ``rule`` (host and path of the rule,
    else null) and ``verdict`` (``default`` for URLs that are not listed).

    Null or malformed URLs have an empty host and path and fit no rule. Rows
    are judged one by one, so repeated rows stay. Rules with a null part are
    ignored; of equal rules with different verdicts, block wins.
    """
    listed = (
        rules.where("verdict is not null and host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("path_length"))
    )
    entries = listed.count()
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    rows = urls.select(
        F.struct(*[F.col(c) for c in carry]).alias("carried"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    final = [*[F.col("carried")[c].alias(c) for c in carry], "host", "path"]
    if not entries:
        return rows.select(*final, F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    blocks = min(max(entries * BITS_PER_ENTRY // 64, 1), MAX_BLOCKS)
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fits = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fits, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    passes = lambda k: F.get("words", _block(k, blocks)).bitwiseAND(_mask(k)) == _mask(k)
    possible = rows.select("*", F.monotonically_increasing_id().alias("row"), _bloom_array(listed, blocks).alias("words")).withColumn(
        "hits", F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.filter(keys, passes))
    )
    exact = listed.select("key", "verdict")
    if entries <= MAX_BROADCAST_ENTRIES:
        exact = F.broadcast(exact)
    hit = F.when(F.col("verdict").isNotNull(), F.struct(F.length("key").alias("n"), F.col("key"), F.col("verdict")))
    return (
        possible.select("row", "carried", "host", "path", F.explode_outer("hits").alias("key"))
        .join(exact, "key", "left")
        .groupBy("row")
        .agg(F.first("carried").alias("carried"), F.first("host").alias("host"), F.first("path").alias("path"), F.max(hit).alias("best"))
        .select(*final, F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def _bloom_array(listed: DataFrame, blocks: int) -> Column:
    """The filter as an array column, read once and bounded by ``MAX_BLOCKS``."""
    words = listed.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("word"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(words, "block", "left")
    whole = every.agg(F.sort_array(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))
    return whole.select(F.col("w.word").alias("words")).scalar()


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return apply_rules(read_table(spark, data_dir, "pages"), rules, carry=("page_id",))
