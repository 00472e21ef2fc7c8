"""Prose word statistics over ``book_lines`` (``line_id``, ``line``).

Lines are cleaned by :func:`tessera.functions.text.clean_line` and split on
single spaces; every line counts, repeated lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text
from tessera.operators.relational import ordered_prefix
from tessera.session import job_folder, spread
from tessera.sources.tables import read_table


def _lines(spark, data_dir) -> DataFrame:
    return spread(read_table(spark, data_dir, "book_lines"))


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.normalize_lines(_lines(spark, data_dir))


def text_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``word`` row per occurrence in the cleaned prose lines."""
    return text.words(_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word, from the written word-count table."""
    out_dir = out_dir or job_folder(spark, "word_counts")
    text.word_counts(_lines(spark, data_dir)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.vocabulary_stats(text.word_counts(_lines(spark, data_dir)))


def word_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full word-count table, then rank its fifteen most frequent words."""
    return text.top_words(word_counts(spark, data_dir, out_dir), k=15)


def book_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines numbered 0, 1, 2, ... in ``line_id`` order, without a one-task window."""
    lines = read_table(spark, data_dir, "book_lines")
    return ordered_prefix(lines, ["line_id"], index_col="idx").select("idx", "line_id", "line")


_CLEAN_SQL = r"""regexp_replace(regexp_replace(lower(line), '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
                      '[^a-z0-9 \t\n\r\x0B\f]', '', 'g')"""

NORMALIZE_LINES_SQL = f"SELECT line_id, {_CLEAN_SQL} AS clean FROM book_lines"

WORD_COUNTS_SQL = f"""
WITH w AS (SELECT unnest(string_split({_CLEAN_SQL}, ' ')) AS word FROM book_lines)
SELECT word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY 1"""

TEXT_WORDS_SQL = f"""
WITH w AS (SELECT unnest(string_split({_CLEAN_SQL}, ' ')) AS word FROM book_lines)
SELECT word FROM w WHERE word <> ''"""

VOCABULARY_STATS_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT count(*)::BIGINT AS unique_words, coalesce(sum(n), 0)::BIGINT AS total_words,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(n) / count(*) END AS mean_per_word FROM c"""

WORD_COUNT_REPORT_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL})
SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank FROM c
ORDER BY n DESC, word LIMIT 15"""

BOOK_LINE_NUMBERS_SQL = """
SELECT (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS idx, line_id, line FROM book_lines"""
