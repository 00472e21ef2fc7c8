"""Film rating jobs: cleaning, statistics, splits and ALS recommendations.

Reads ``ratings`` (user_id, film_id, rating, rated_at; re-ratings, copies and
null ratings occur) and ``films`` (film_id, title, genres). Ratings are
cleaned to one current rating per user and film before anything else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbours, recommend as rec
from tessera.session import job_folder
from tessera.sources.ratings import clean_ratings, ingest_films, parse_film_lines, parse_rating_lines
from tessera.sources.ratings_table import RatingsTable
from tessera.sources.tables import read_table

RANKS = (4, 8, 12)
ITERATIONS = 5
REG = 0.1
MIN_SUPPORT = 75
TOP_N = 20


def cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_films(read_table(spark, data_dir, "films"))


# The film catalogue is broadcast only up to this many rows.
MAX_BROADCAST_FILMS = 1_000_000


def film_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue as a join side: broadcast after a size check,
    otherwise an ordinary shuffled join."""
    catalogue = films(spark, data_dir)
    small = catalogue.limit(MAX_BROADCAST_FILMS + 1).count() <= MAX_BROADCAST_FILMS
    return F.broadcast(catalogue) if small else catalogue


def ingest_ratings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The table of current ratings, into which each year's ratings are merged as they
    would have arrived."""
    raw = read_table(spark, data_dir, "ratings")
    table = RatingsTable(spark, table_dir or job_folder(spark, "current_ratings"))
    year = F.year("rated_at")
    for (one,) in raw.select(year).distinct().orderBy(year).collect():
        table.merge(raw.where(year == one))
    return table.read()


def rated_titles(spark: SparkSession, ratings: str, films: str, out_dir: str | None = None) -> DataFrame:
    """Every rating with its film's title, from two texts at the given paths whose fields are
    separated by double colons. Good and quarantined rating lines are written first."""
    written = parse_rating_lines(spark.read.text(ratings)).write(out_dir or job_folder(spark, "rating_lines"))
    titles = parse_film_lines(spark.read.text(films))
    return written.good.join(titles, "film_id", "left").select("user_id", "film_id", "rating", "title")


def ingest_films_job(spark, data_dir):
    return films(spark, data_dir)


def rating_split(spark, data_dir):
    return rec.rating_split(cleaned_ratings(spark, data_dir)).select("user_id", "film_id", "rating", "split")


def film_rating_stats(spark, data_dir):
    return rec.film_stats(cleaned_ratings(spark, data_dir), films(spark, data_dir))


def film_top_rated(spark, data_dir):
    return rec.top_rated(film_rating_stats(spark, data_dir), more_than=500, k=20)


def film_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty well-supported films that are judged most like each rated film, with titles."""
    found = neighbours.film_neighbours(cleaned_ratings(spark, data_dir), more_than=MIN_SUPPORT, k=TOP_N)
    titles = film_lookup(spark, data_dir).select("film_id", "title")
    others = titles.toDF("neighbour_id", "neighbour_title")
    return found.join(titles, "film_id", "left").join(others, "neighbour_id", "left").select(
        "film_id", "neighbour_id", "title", "neighbour_title", "similarity", "n_common", "rank"
    )


def rec_mean_baseline(spark, data_dir):
    split = rating_split(spark, data_dir)
    mean = split.where(F.col("split") == "train").agg(F.avg("rating").alias("train_mean"))
    test = split.where(F.col("split") == "test").crossJoin(F.broadcast(mean))
    err = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("train_mean"), 2))).alias("test_rmse"))
    return mean.crossJoin(err)


def rec_unrated_films(spark, data_dir):
    cleaned = cleaned_ratings(spark, data_dir)
    return rec.unrated_candidates(cleaned, rec.qualifying_films(cleaned, MIN_SUPPORT))


@dataclass
class RankChoice:
    split: DataFrame
    val_rmse: dict[int, float]
    best_rank: int
    train_mean: float
    models: dict

    @property
    def best_model(self):
        return self.models[self.best_rank]


def _split_table(spark, data_dir) -> DataFrame:
    """The cleaned, split ratings saved once to the work folder, so every model
    fit reads the same materialised table."""
    return rating_split(spark, data_dir).checkpoint(eager=True)


def choose_rank(spark, data_dir, ranks=RANKS) -> RankChoice:
    return choose_rank_on(_split_table(spark, data_dir), ranks)


def choose_rank_on(split: DataFrame, ranks=RANKS) -> RankChoice:
    """Fit every rank on the training part and choose by validation error."""
    train = split.where(F.col("split") == "train")
    val = split.where(F.col("split") == "validation")
    def fit_and_score(r):
        model = rec.fit_als(train, r, ITERATIONS, REG)
        return r, model, rec.rmse(rec.predict(model, val)).first()["rmse"]

    # The candidate fits are independent Spark jobs, submitted from parallel
    # threads (as model tuning does) so that they share the cluster.
    scores, models = {}, {}
    with ThreadPoolExecutor(max_workers=len(ranks)) as pool:
        for r, model, err in pool.map(fit_and_score, ranks):
            models[r], scores[r] = model, err
    best = min(ranks, key=lambda r: (scores[r], r))
    train_mean = train.agg(F.avg("rating")).first()[0]
    return RankChoice(split, scores, best, train_mean, models)


def rec_select_rank(spark, data_dir):
    c = choose_rank(spark, data_dir)
    rows = [(r, float(c.val_rmse[r]), r == c.best_rank) for r in RANKS]
    return spark.createDataFrame(rows, "rank int, val_rmse double, is_best boolean")


def rec_als_predict(spark, data_dir):
    split = _split_table(spark, data_dir)
    model = rec.fit_als(split.where(F.col("split") == "train"), 8, ITERATIONS, REG)
    held = split.where(F.col("split") != "train")
    return rec.predict(model, held).select("user_id", "film_id", "split", "rating", "prediction")


def rec_rmse(spark, data_dir):
    """RMSE of the rank-8 model per held-out split, over the pairs that have
    both a prediction and an actual rating."""
    scored = rec_als_predict(spark, data_dir)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
    )


def holdout_errors(c: RankChoice, model: rec.FactorModel) -> DataFrame:
    """Test RMSE of a model with the chosen rank and of the training mean."""
    test = c.split.where(F.col("split") == "test")
    model_error = rec.rmse(rec.predict(model, test)).first()["rmse"]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(c.train_mean), 2)))).first()[0]
    return c.split.sparkSession.createDataFrame([(c.best_rank, model_error, base)], "best_rank int, test_rmse double, baseline_rmse double")


def rec_holdout_rmse(spark, data_dir):
    c = choose_rank(spark, data_dir)
    return holdout_errors(c, c.best_model)


def _with_titles(ranked: DataFrame, titles: DataFrame, qualifying: DataFrame) -> DataFrame:
    return ranked.join(titles, "film_id").join(qualifying, "film_id").select(
        "user_id", "film_id", "title", "prediction", F.col("n_ratings").cast("bigint"), F.col("rank").cast("int")
    )


def _write_beside_errors(recommended: DataFrame, errors: DataFrame, out_dir: str) -> DataFrame:
    """Write recommendations and the model's test errors; return the former as written."""
    errors.write.parquet(f"{out_dir}/errors")
    recommended.write.parquet(f"{out_dir}/films")
    return recommended.sparkSession.read.parquet(f"{out_dir}/films")


def film_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to 20 unrated well-supported films per user, by the model whose rank is best on
    validation. Its test error and that of the mean are written to ``errors`` beside them."""
    c = choose_rank(spark, data_dir)
    qualifying = rec.qualifying_films(c.split, MIN_SUPPORT)
    ranked = rec.recommend(c.best_model, c.split, c.split, qualifying, TOP_N)
    recommended = _with_titles(ranked, film_lookup(spark, data_dir), qualifying)
    return _write_beside_errors(recommended, holdout_errors(c, c.best_model), out_dir or job_folder(spark, "film_recommendations"))


def rec_top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for the users of ``requested_users`` only. Users without a
    training rating get none; repeated requests count once."""
    c = choose_rank(spark, data_dir)
    qualifying = rec.qualifying_films(c.split, MIN_SUPPORT)
    asked = read_table(spark, data_dir, "requested_users")
    return _with_titles(rec.recommend(c.best_model, asked, c.split, qualifying, TOP_N), film_lookup(spark, data_dir), qualifying)


def recommend_to_new_users(known: DataFrame, new: DataFrame, titles: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Recommend well-supported films to users who bring their own ratings.

    ``known`` and ``new`` are raw ratings and ``titles`` the film catalogue. The rank is chosen
    on known ratings; the model is then refitted with all new ones added to its training part.
    Its error on known test ratings is written to ``errors`` beside the recommendations.
    """
    spark = known.sparkSession
    c = choose_rank_on(rec.rating_split(clean_ratings(known)).select("user_id", "film_id", "rating", "split").checkpoint(eager=True))
    added = clean_ratings(new).select("user_id", "film_id", "rating").checkpoint(eager=True)
    train = c.split.where(F.col("split") == "train").select("user_id", "film_id", "rating")
    model = rec.fit_als(train.unionByName(added), c.best_rank, ITERATIONS, REG)
    qualifying = rec.qualifying_films(c.split, MIN_SUPPORT)
    recommended = _with_titles(rec.recommend(model, added, added, qualifying, TOP_N), ingest_films(titles), qualifying)
    return _write_beside_errors(recommended, holdout_errors(c, model), out_dir or job_folder(spark, "new_user_films"))


def rec_add_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with a stand-in new user copying the heaviest rater, and
    recommend twenty unrated well-supported films to the new user."""
    c = choose_rank(spark, data_dir)
    stats = c.split.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    heavy = stats.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).first()["user_id"]
    new_id = c.split.agg(F.max("user_id")).first()[0] + 1
    added = c.split.where(F.col("user_id") == heavy).select(F.lit(new_id).cast("bigint").alias("user_id"), "film_id", "rating")
    train = c.split.where(F.col("split") == "train").select("user_id", "film_id", "rating").unionByName(added)
    model = rec.fit_als(train, c.best_rank, ITERATIONS, REG)
    qualifying = rec.qualifying_films(c.split, MIN_SUPPORT)
    return _with_titles(rec.recommend(model, added, added, qualifying, TOP_N), film_lookup(spark, data_dir), qualifying).drop("n_ratings")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

CLEAN_RATINGS_SQL = """
WITH cleaned AS (
  SELECT user_id, film_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, film_id
), split AS (
  SELECT *, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('0:' || user_id || ':' || film_id), 1, 8))::BIGINT / 4294967296.0 AS u
        FROM cleaned)
)
"""

INGEST_RATINGS_SQL = CLEAN_RATINGS_SQL + "SELECT user_id, film_id, rating, rated_at FROM cleaned"
INGEST_FILMS_SQL = "SELECT film_id, title FROM films"
RATING_SPLIT_SQL = CLEAN_RATINGS_SQL + "SELECT user_id, film_id, rating, split FROM split"
FILM_RATING_STATS_SQL = CLEAN_RATINGS_SQL + """
SELECT c.film_id, f.title, count(*)::BIGINT AS n_ratings, avg(c.rating) AS mean_rating
FROM cleaned c JOIN films f USING (film_id) GROUP BY c.film_id, f.title"""
FILM_TOP_RATED_SQL = CLEAN_RATINGS_SQL + """
, s AS (SELECT c.film_id, f.title, count(*)::BIGINT AS n_ratings, avg(c.rating) AS mean_rating
        FROM cleaned c JOIN films f USING (film_id) GROUP BY c.film_id, f.title HAVING count(*) > 500)
SELECT film_id, title, n_ratings, mean_rating,
       row_number() OVER (ORDER BY round_even(mean_rating, 3) DESC, title DESC, film_id)::INTEGER AS rank
FROM s ORDER BY rank LIMIT 20"""
FILM_NEIGHBOURS_SQL = CLEAN_RATINGS_SQL + """
, d AS (SELECT user_id, film_id, rating - avg(rating) OVER (PARTITION BY user_id) AS deviation FROM cleaned)
, s AS (SELECT film_id, sqrt(sum(deviation * deviation)) AS norm, count(*) AS n FROM d GROUP BY film_id)
, p AS (SELECT a.film_id, b.film_id AS neighbour_id, sum(a.deviation * b.deviation) AS dot, count(*)::BIGINT AS n_common
        FROM d a JOIN d b ON a.user_id = b.user_id AND a.film_id <> b.film_id GROUP BY ALL)
, r AS (SELECT p.film_id, neighbour_id, dot / (x.norm * y.norm) AS similarity, n_common
        FROM p JOIN s x ON x.film_id = p.film_id JOIN s y ON y.film_id = neighbour_id
        WHERE y.n > 75 AND x.norm > 0 AND y.norm > 0)
, k AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS rank
        FROM r WHERE round(similarity, 9) > 0)
SELECT k.film_id, neighbour_id, f.title, g.title AS neighbour_title, similarity, n_common, rank
FROM k LEFT JOIN films f ON f.film_id = k.film_id LEFT JOIN films g ON g.film_id = neighbour_id WHERE rank <= 20"""
REC_MEAN_BASELINE_SQL = CLEAN_RATINGS_SQL + """
SELECT (SELECT avg(rating) FROM split WHERE split = 'train') AS train_mean,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM split WHERE split = 'train'), 2))) AS test_rmse
FROM split WHERE split = 'test'"""
REC_UNRATED_FILMS_SQL = CLEAN_RATINGS_SQL + """
, q AS (SELECT film_id FROM cleaned GROUP BY 1 HAVING count(*) > 75)
, u AS (SELECT DISTINCT user_id FROM cleaned)
SELECT u.user_id, q.film_id::INTEGER AS film_id FROM u, q
WHERE NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.user_id = u.user_id AND c.film_id = q.film_id)"""
