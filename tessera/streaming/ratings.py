"""Per-film rating statistics maintained from a stream of raw ratings.

Each batch is merged into a table of current ratings, by user and film: the latest
rating counts, the highest on equal times. Merging a batch again changes nothing, so a
batch may be repeated after a stop. Statistics are summed up from the current ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.ratings_table import RatingsTable
from tessera.streaming.files import run_to_end, stream_source

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("film_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]
)


def current_ratings(spark: SparkSession, state_dir: str) -> RatingsTable:
    return RatingsTable(spark, f"{state_dir}/ratings")


def film_stats_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None, once: bool = False
) -> None:
    table = current_ratings(spark, state_dir)
    ratings = stream_source(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    run_to_end(ratings, lambda batch, _: table.merge(batch), f"{state_dir}/checkpoint", once=once)


def current_film_stats(spark: SparkSession, state_dir: str, films: DataFrame) -> DataFrame:
    stats = current_ratings(spark, state_dir).read().groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return stats.join(films.select("film_id", "title"), "film_id").select(
        "film_id", "title", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("mean_rating")
    )
