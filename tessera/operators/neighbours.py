"""Films that the same users judge alike.

Two films are alike when their ratings lie on the same side of each common user's
mean. The sums over common users are products of matrices, users by films, which
tasks build from blocks of users and add up, so no pair of one user's ratings ever
becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import ordered_prefix
from tessera.session import default_parallelism, ship_package

#: Films of one block and users whose ratings are multiplied at a time.
FILMS, USERS = 2048, 1024
#: Films whose sums are handed over at a time.
ROWS = 128


def _dense(films: pa.ListArray, deviations: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Users by films of a block: the deviations, and 1 where there is a rating."""
    at = films.flatten().to_numpy() % FILMS
    user = np.repeat(np.arange(len(films)), films.value_lengths().to_numpy())
    values, rated = np.zeros((len(films), FILMS)), np.zeros((len(films), FILMS), np.float32)
    values[user, at], rated[user, at] = deviations.flatten().to_numpy(), 1
    return values, rated


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for pairs of films, from rows that are sorted by their two blocks."""

    def sums(blocks: tuple[int, int], dot: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, FILMS, ROWS):
            a, b = np.nonzero(common[start : start + ROWS])
            a += start
            if blocks[0] == blocks[1]:
                a, b = a[a < b], b[a < b]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (blocks[0] * FILMS + a, blocks[1] * FILMS + b, dot[a, b], common[a, b])], ["a", "b", "dot", "n_common"])

    last, dot, common = None, None, None
    for batch in batches:
        blocks = np.stack([batch.column(c).to_numpy() for c in ("block_a", "block_b")])
        cuts = np.flatnonzero((blocks[:, 1:] != blocks[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start == end:
                continue
            if last != (now := tuple(blocks[:, start].tolist())):
                if last is not None:
                    yield from sums(last, dot, common)
                last, dot, common = now, np.zeros((FILMS, FILMS)), np.zeros((FILMS, FILMS), np.int64)
            for at in range(start, end, USERS):
                part = batch.slice(at, min(USERS, end - at))
                (va, ra), (vb, rb) = (_dense(part.column(f"films_{c}"), part.column(f"deviations_{c}")) for c in "ab")
                dot += va.T @ vb
                common += (ra.T @ rb).astype(np.int64)
    if last is not None:
        yield from sums(last, dot, common)


def film_neighbours(cleaned: DataFrame, *, more_than: int, k: int) -> DataFrame:
    """For every rated film the ``k`` most similar ones with more than ``more_than`` ratings.

    ``cleaned`` has one rating per user and film. Similarity is the cosine of the ratings'
    deviations from their users' means. Returns ``film_id``, ``neighbour_id``, ``similarity``,
    ``n_common`` (users who rated both) and ``rank``; only positive similarities count, and
    ties go to the smaller id. A film whose ratings all equal their users' means has no neighbours.
    """
    spark = cleaned.sparkSession
    ship_package(spark)
    means = cleaned.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    rated = cleaned.join(means, "user_id").select("user_id", "film_id", (F.col("rating") - F.col("mean")).alias("deviation")).checkpoint()
    norm = F.sqrt(F.sum(F.col("deviation") * F.col("deviation")))
    films = ordered_prefix(rated.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), norm.alias("norm")), ["film_id"], index_col="number").checkpoint()

    numbered = rated.join(films.select("film_id", "number"), "film_id").withColumn("block", F.floor(F.col("number") / FILMS))
    # One row for each user and block of films, so its lists are never longer than a block.
    ratings = F.collect_list(F.struct("number", "deviation"))
    users = numbered.groupBy("user_id", "block").agg(ratings.alias("ratings")).select("user_id", "block", "ratings.number", "ratings.deviation").checkpoint()
    side = lambda c: users.toDF("user_id", f"block_{c}", f"films_{c}", f"deviations_{c}")
    # Each task adds up its users, so what it hands over doesn't grow with them.
    tasks = default_parallelism(spark)
    pairs = (
        side("a").join(side("b"), "user_id").where("block_a <= block_b")
        .withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(tasks)))
        .repartition(tasks, "block_a", "block_b", "part").sortWithinPartitions("block_a", "block_b")
        .drop("user_id", "part")
        .mapInArrow(_pair_sums, "a long, b long, dot double, n_common long")
        .groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("n_common").alias("n_common"))
        .where("dot > 0")
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "dot", "n_common").select("pair.*", "dot", "n_common")
    one = films.select(F.col("number").alias("a"), "film_id", F.col("norm").alias("norm_a"))
    other = films.where(F.col("n") > more_than).select(F.col("number").alias("b"), F.col("film_id").alias("neighbour_id"), F.col("norm").alias("norm_b"))
    similarity = F.least(F.col("dot") / (F.col("norm_a") * F.col("norm_b")), F.lit(1.0))
    scored = both.join(other, "b").join(one, "a").withColumn("similarity", similarity).withColumn("rounded", F.round("similarity", 9)).where("rounded > 0")
    order = Window.partitionBy("film_id").orderBy(F.desc("rounded"), "neighbour_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("film_id", "neighbour_id", "similarity", "n_common", "rank")
