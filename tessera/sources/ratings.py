"""Rating and film catalogue ingestion.

The current-ratings rule is a max over ``(rated_at, rating)`` per
``(user_id, film_id)``: associative, commutative and idempotent, so merging
batches in any order, or twice, gives the same table as cleaning everything
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.points import NUMBER
from tessera.sources.tables import Parsed, guard_ok, parse_barrier

RATING_COLUMNS = ["user_id", "film_id", "rating", "rated_at"]


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One row per (user, film): the latest rating, the highest on equal times.

    Null ratings are dropped and exact copies collapse. The aggregate keeps
    one small struct per key and combines map-side, so a heavy rater does not
    load one task.
    """
    best = (
        raw.where(F.col("rating").isNotNull())
        .groupBy("user_id", "film_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("b"))
    )
    return best.select("user_id", "film_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at"))


def merge_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw ratings into a current-ratings table."""
    return clean_ratings(current.select(*RATING_COLUMNS).unionByName(batch.select(*RATING_COLUMNS)))


def ingest_films(films: DataFrame) -> DataFrame:
    """``(film_id, title)`` verbatim; genres are dropped."""
    return films.select(F.col("film_id").cast("int"), "title")


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """``(user_id, film_id, rating)`` from lines ``user::film::rating::time`` in column ``value``.
    Lines without exactly four fields, two integers and a finite number are quarantined."""
    parts = F.split("value", "::", -1)
    texts = [F.get(parts, F.lit(i)) for i in range(3)]
    user, film, rating = (t.try_cast(kind) for t, kind in zip(texts, ("bigint", "int", "double")))
    whole = texts[0].rlike(r"^[+-]?[0-9]+\z") & texts[1].rlike(r"^[+-]?[0-9]+\z") & texts[2].rlike(rf"^{NUMBER}\z")
    ok = (F.size(parts) == 4) & whole & user.isNotNull() & film.isNotNull() & (F.abs(rating) < float("inf"))
    named = [user.alias("user_id"), film.alias("film_id"), rating.alias("rating")]
    tagged = guard_ok(lines.select("value", *named, F.coalesce(ok, F.lit(False)).alias("ok"), parse_barrier()))
    return Parsed.split(tagged, {c: c for c in ("user_id", "film_id", "rating")}, ["value"])


def parse_film_lines(lines: DataFrame) -> DataFrame:
    """``(film_id, title)`` from lines ``film::title::genres``. The title is all between the first
    and the last separator, colons included. Other lines are left out."""
    pattern = r"(?s)^([0-9]+)::(.*)::.*\z"
    found = lines.where(F.col("value").rlike(pattern))
    return found.select(F.regexp_extract("value", pattern, 1).cast("int").alias("film_id"), F.regexp_extract("value", pattern, 2).alias("title"))
