"""Word statistics and TF-IDF over tokenized records.

Records are ``(id, tokens array<string>)``. Term statistics are long tables,
one row per record and token, so no per-record dictionary ever has to be
built or shipped: idf is an aggregate by token and tf an aggregate by
(record, token), both with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import clean_line, line_words, word_tokens
from tessera.operators.relational import top_k

# Stop lists longer than this are removed by a join instead of an array literal.
MAX_INLINE_STOPWORDS = 10_000


def normalize_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    return lines.select(F.col(id_col), clean_line(F.col(line_col)).alias("clean"))


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word`` row per occurrence in the cleaned lines."""
    return lines.select(F.explode(line_words(clean_line(F.col(line_col)))).alias("word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    agg = counts.agg(F.count(F.lit(1)).alias("unique_words"), F.sum("n").alias("total_words"))
    return agg.select(
        F.col("unique_words").cast("bigint"),
        F.coalesce(F.col("total_words"), F.lit(0)).cast("bigint").alias("total_words"),
        F.try_divide(F.col("total_words").cast("double"), F.col("unique_words").cast("double")).alias("mean_per_word"),
    )


def top_words(counts: DataFrame, k: int = 15) -> DataFrame:
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)


def tokenize(records: DataFrame, text_col: str, stopwords: DataFrame | None = None, word_col: str = "word") -> DataFrame:
    """Add ``tokens``: ASCII word runs of ``text_col``, lower-cased, order and
    repeats kept, minus the stop list. A stop list of bounded size is inlined
    as an array literal; a larger one is removed with a join by position."""
    toks = word_tokens(F.col(text_col))
    if stopwords is None:
        return records.withColumn("tokens", toks)
    stop = stopwords.select(F.col(word_col).alias("token")).distinct()
    few = stop.limit(MAX_INLINE_STOPWORDS + 1).collect()
    if len(few) <= MAX_INLINE_STOPWORDS:
        words_lit = F.array(*[F.lit(r.token) for r in few]) if few else F.array().cast("array<string>")
        return records.withColumn("tokens", F.filter(toks, lambda t: ~F.array_contains(words_lit, t)))
    # Saved with their ids, so both sides of the join below see the same ids.
    keyed = records.withColumn("__rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    exploded = keyed.select("__rid", F.posexplode(toks).alias("pos", "token"))
    kept = exploded.join(stop, "token", "left_anti")
    lists = kept.groupBy("__rid").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("__t"))
    return (
        keyed.join(lists, "__rid", "left")
        .withColumn("tokens", F.coalesce(F.transform("__t", lambda s: s["token"]), F.array().cast("array<string>")))
        .drop("__rid", "__t")
    )


def term_frequency(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, token, tf)``: occurrences over the record's token count.
    ``keys`` identify a record (an id, plus any columns it determines)."""
    exploded = tokens.select(*keys, F.size("tokens").alias("__len"), F.explode("tokens").alias("token"))
    return exploded.groupBy(*keys, "token").agg((F.count(F.lit(1)) / F.first("__len")).alias("tf"))


def scalar(df: DataFrame, col: Column | str, name: str) -> DataFrame:
    """A one-row table holding an aggregate, to attach as a broadcast scalar."""
    return df.agg((F.col(col) if isinstance(col, str) else col).alias(name))


def document_frequency(tokens: DataFrame, id_col: str) -> DataFrame:
    """``(token, df, idf)`` with idf = N / df, no logarithm; N counts every
    distinct record, token-less ones included."""
    n = scalar(tokens, F.count_distinct(id_col), "__N")
    df = (
        tokens.select(F.col(id_col), F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return df.crossJoin(F.broadcast(n)).select(
        "token", F.col("df").cast("bigint"), (F.col("__N") / F.col("df")).alias("idf")
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    return tf.join(idf.select("token", "idf"), "token").select(
        *[c for c in tf.columns if c not in ("token", "tf")], "token", (F.col("tf") * F.col("idf")).alias("weight")
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int, spark) -> DataFrame:
    """``(bin, lower, n)`` for bins 1..``bins`` of equal width between the least
    and greatest value; bin i holds [lo + (i-1)w, lo + iw), the last also holds
    the maximum; with one distinct value everything is in bin 1."""
    bounds = values.agg(F.min(col).alias("__lo"), F.max(col).alias("__hi")).select(
        "__lo", "__hi", ((F.col("__hi") - F.col("__lo")) / F.lit(float(bins))).alias("__w")
    )
    v, lo, w = F.col(col), F.col("__lo"), F.col("__w")
    guess = F.floor((v - lo) / w).cast("int") + 1
    # Correct the floor where rounding puts a value across an edge.
    fixed = (
        F.when(v < lo + (guess - 1) * w, guess - 1)
        .when(v >= lo + guess * w, guess + 1)
        .otherwise(guess)
    )
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counted = (
        values.crossJoin(F.broadcast(bounds))
        .select(b.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.crossJoin(F.broadcast(bounds))
        .join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
