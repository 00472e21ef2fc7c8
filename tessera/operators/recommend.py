"""Rating statistics and low-rank matrix factorisation recommendations.

The factor model is ``pyspark.ml.recommendation.ALS`` on explicit ratings.
Candidate films for a user are the films with enough ratings that the user
has not rated. Recommendations come from products of blocks of factors
(:func:`recommend`). Where the candidates themselves are wanted, they are built
per user by ``array_except`` and ``explode``, with no cross product of tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_unit
from tessera.operators.relational import top_k

INT_MAX = 2**31 - 1
# The qualifying-film array is built only when at most this many films qualify.
MAX_CANDIDATE_FILMS = 1_000_000
# Films whose factors are sent to the tasks together, and users scored together.
FILM_BLOCK, USER_BLOCK = 100_000, 256
SCORED = "user_id long, film_id int, prediction double"


def rating_split(cleaned: DataFrame, seed: int = 0, weights: Sequence[float] = (6, 2, 2)) -> DataFrame:
    """``split`` by the first 8 hex digits of MD5 of 'seed:user:film' over 2^32."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("film_id").cast("string"))
    u = md5_unit(key)
    total = float(sum(weights))
    c1, c2 = weights[0] / total, (weights[0] + weights[1]) / total
    split = F.when(u < c1, "train").when(u < c2, "validation").otherwise("test")
    return cleaned.withColumn("split", split)


def film_stats(cleaned: DataFrame, films: DataFrame) -> DataFrame:
    counts = cleaned.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    return counts.join(films, "film_id").select("film_id", "title", "n_ratings", "mean_rating")


def top_rated(stats: DataFrame, more_than: int = 500, k: int = 20) -> DataFrame:
    """Best means among well-supported films: mean rounded half-even to three
    decimals descending, then title descending, then film id."""
    eligible = stats.where(F.col("n_ratings") > more_than)
    order = [F.bround("mean_rating", 3).desc(), F.col("title").desc(), F.col("film_id").asc()]
    return top_k(eligible, order, k).select("film_id", "title", "n_ratings", "mean_rating", "rank")


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


@dataclass
class FactorModel:
    """A fitted model and, where user ids exceed its 32-bit range, their numbers."""

    als: ALSModel
    users: DataFrame | None


def _exceeds_int(ratings: DataFrame) -> bool:
    r = ratings.agg(F.min("user_id"), F.max("user_id")).first()
    return r[0] is not None and (r[0] < -INT_MAX - 1 or r[1] > INT_MAX)


def dense_user_ids(ratings: DataFrame) -> DataFrame:
    """``(user_id, user_idx)`` numbering users 0.. for models that need 32-bit ids."""
    from tessera.operators.relational import ordered_prefix

    users = ratings.select("user_id").distinct()
    return ordered_prefix(users, ["user_id"], index_col="user_idx").select(
        "user_id", F.col("user_idx").cast("int").alias("user_idx")
    )


def fit_als(train: DataFrame, rank: int, iters: int = 5, reg: float = 0.1, seed: int = 42) -> FactorModel:
    """Explicit-feedback ALS; unseen users or films get no prediction."""
    users = dense_user_ids(train) if _exceeds_int(train) else None
    als = ALS(
        rank=rank,
        maxIter=iters,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="film_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=False,
        implicitPrefs=False,
    )
    numbered = train.withColumn("user_idx", F.col("user_id")) if users is None else train.join(users, "user_id")
    data = numbered.select(F.col("user_idx").cast("int").alias("user_id"), F.col("film_id").cast("int"), F.col("rating").cast("float"))
    return FactorModel(als.fit(data), users)


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Raw (unclipped) predictions for pairs whose user and film were trained."""
    if model.users is None:
        # Ids outside the range were not trained.
        inside = pairs.where(F.col("user_id").between(-INT_MAX - 1, INT_MAX))
        numbered = inside.withColumn("__u", F.col("user_id").cast("int"))
    else:
        numbered = pairs.join(model.users.withColumnRenamed("user_idx", "__u"), "user_id").select(*[pairs[c] for c in pairs.columns], "__u")
    keyed = numbered.withColumn("__f", F.col("film_id").cast("int"))
    scorer = model.als.copy().setUserCol("__u").setItemCol("__f").setPredictionCol("__p")
    out = scorer.transform(keyed)
    return out.withColumn("prediction", F.col("__p").cast("double")).drop("__u", "__f", "__p")


def qualifying_films(cleaned: DataFrame, more_than: int = 75) -> DataFrame:
    return cleaned.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ratings")).where(F.col("n_ratings") > more_than)


def unrated_candidates(cleaned: DataFrame, qualifying: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, film_id)`` for each user and qualifying film the user has not rated.

    ``users`` (default: every user with a rating) limits whose candidates are built.
    """
    n_films = qualifying.count()
    if n_films > MAX_CANDIDATE_FILMS:
        raise ValueError(f"{n_films} qualifying films exceed the candidate array bound")
    films = qualifying.agg(F.sort_array(F.collect_list(F.col("film_id").cast("int"))).alias("__films"))
    rated = cleaned.groupBy("user_id").agg(F.collect_set(F.col("film_id").cast("int")).alias("__rated"))
    if users is not None:
        rated = users.select("user_id").distinct().join(rated, "user_id", "left").withColumn(
            "__rated", F.coalesce("__rated", F.array().cast("array<int>"))
        )
    # ``films`` is a single row (a global aggregate), attached as a broadcast scalar.
    return rated.crossJoin(F.broadcast(films)).select(
        "user_id", F.explode(F.array_except("__films", "__rated")).alias("film_id")
    )


def user_factors(model: FactorModel) -> DataFrame:
    """``(user_id, features)`` of every trained user."""
    factors = model.als.userFactors
    if model.users is None:
        return factors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    return factors.join(model.users, F.col("id") == F.col("user_idx")).select("user_id", "features")


def recommend(model: FactorModel, users: DataFrame, rated: DataFrame, films: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best ``films`` for each of ``users`` that the user has not ``rated``:
    ``(user_id, film_id, prediction, rank)``, ties by film id.

    Only users and films with training ratings are considered. The factors of the
    films go to all tasks, in blocks of ``FILM_BLOCK``, and each task multiplies them
    with its users' factors, so no row is built for a pair that is not recommended.
    """
    seen = rated.groupBy("user_id").agg(F.collect_set(F.col("film_id").cast("int")).alias("seen"))
    rows = user_factors(model).join(users.select("user_id").distinct(), "user_id", "left_semi").join(seen, "user_id", "left")
    wanted = films.select(F.col("film_id").cast("int").alias("id")).distinct()
    items = model.als.itemFactors.join(wanted, "id").select("id", "features").checkpoint(eager=True)
    blocks = max(1, math.ceil(items.count() / FILM_BLOCK))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toPandas()
        if len(part):
            found.append(rows.mapInArrow(_best_films(part["id"].to_numpy(), np.stack(part["features"]).astype(np.float32), k), SCORED))
    scored = reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], SCORED)
    return top_per_user(scored, k)


def _best_films(ids: np.ndarray, factors: np.ndarray, k: int) -> Callable:
    """Score a block of films, in order of their ids, for batches of users."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), USER_BLOCK):
                part = batch.slice(start, USER_BLOCK)
                own = part.column("features").flatten().to_numpy().reshape(len(part), -1)
                scores = own @ factors.T
                for row, seen in enumerate(part.column("seen")):
                    if seen.is_valid:
                        scores[row, np.isin(ids, seen.values.to_numpy())] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row = np.repeat(np.arange(len(part)), best.shape[1])
                prediction = scores[row, best.ravel()].astype(np.float64)
                new = np.isfinite(prediction)
                user = part.column("user_id").to_numpy()[row[new]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (user, ids[best.ravel()[new]].astype(np.int32), prediction[new])], ["user_id", "film_id", "prediction"])

    return score


def top_per_user(scored: DataFrame, k: int = 20) -> DataFrame:
    """Rank 1..k per user by prediction descending, then film id. The filter
    on ``row_number`` lets Spark keep only k rows per user before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("film_id").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
