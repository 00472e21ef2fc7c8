import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import neighbours, recommend as rec
from tessera.plans import films
from tessera.sources.ratings import clean_ratings, merge_ratings
from tessera.sources.ratings_table import RatingsTable
from tests.oracle import assert_same

CASES = [
    ("ingest_ratings", films.INGEST_RATINGS_SQL),
    ("ingest_films_job", films.INGEST_FILMS_SQL),
    ("rating_split", films.RATING_SPLIT_SQL),
    ("film_rating_stats", films.FILM_RATING_STATS_SQL),
    ("film_top_rated", films.FILM_TOP_RATED_SQL),
    ("film_neighbours", films.FILM_NEIGHBOURS_SQL),
    ("rec_mean_baseline", films.REC_MEAN_BASELINE_SQL),
    ("rec_unrated_films", films.REC_UNRATED_FILMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_films_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(films, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(films, name)(spark, odd_dir), sql, odd_dir)


def test_neighbours_match_plain_sums(spark):
    rng = np.random.default_rng(4)
    stars = {(u, f): float(rng.integers(1, 6)) for u in range(40) for f in range(1, 24) if rng.random() < 0.5}
    stars |= {(99, 50): 4.0, (98, 51): 2.0, (98, 1): 2.0}  # films 50 and 51 never differ from a mean
    rows = spark.createDataFrame([(*key, r) for key, r in stars.items()], "user_id long, film_id int, rating double")
    mean = {u: np.mean([r for (v, _), r in stars.items() if v == u]) for u, _ in stars}
    by_film = {}
    for (u, f), r in stars.items():
        by_film.setdefault(f, {})[u] = r - mean[u]
    norm = {f: sum(d * d for d in x.values()) ** 0.5 for f, x in by_film.items()}
    want = {}
    for a in by_film:
        near = [(-round(sum(by_film[a][u] * by_film[b][u] for u in by_film[a].keys() & by_film[b].keys()) / (norm[a] * norm[b]), 9), b) for b in by_film if a != b and norm[a] * norm[b] and len(by_film[b]) > 15]
        want |= {(a, b): (i, -s, len(by_film[a].keys() & by_film[b].keys())) for i, (s, b) in enumerate(sorted(x for x in near if x[0] < 0)[:4], 1)}
    got = neighbours.film_neighbours(rows, more_than=15, k=4).collect()
    assert {(r.film_id, r.neighbour_id): (r.rank, round(r.similarity, 9), r.n_common) for r in got} == want
    assert neighbours.film_neighbours(rows.limit(0), more_than=15, k=4).count() == 0


def test_top_rated_with_low_support(spark, sf_medium):
    stats = films.film_rating_stats(spark, sf_medium)
    top = rec.top_rated(stats, more_than=30, k=20).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(r.n_ratings > 30 for r in top)


def test_rmse_literals(spark):
    actual = spark.createDataFrame([(1, 2, 3.0), (1, 3, 5.0), (2, 1, 5.0), (2, 2, 1.0)], "user_id long, film_id int, rating double")
    pred = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 3.0), (2, 2, 2.0), (2, 3, 4.0)],
        "user_id long, film_id int, prediction double",
    )
    got = rec.rmse(actual.join(pred, ["user_id", "film_id"])).first()["rmse"]
    assert got == pytest.approx(1.22474487139)
    pred2 = spark.createDataFrame([(2, 2, 5.0), (1, 2, 5.0)], "user_id long, film_id int, prediction double")
    assert rec.rmse(actual.join(pred2, ["user_id", "film_id"])).first()["rmse"] == pytest.approx(3.16227766017)


def test_user_ids_beyond_32_bits_get_predictions(spark):
    first = 2**31 - 3
    r = spark.createDataFrame([(first + u, f, float(1 + (u * f) % 5)) for u in range(6) for f in range(1, 7)], "user_id long, film_id int, rating double")
    got = rec.predict(rec.fit_als(r, 2), r.union(r.limit(1).withColumn("user_id", F.lit(5).cast("long"))))
    assert got.columns == ["user_id", "film_id", "rating", "prediction"]
    assert {x.user_id for x in got.collect()} == {first + u for u in range(6)} and got.count() == 36


def test_film_stats_literals(spark):
    r = spark.createDataFrame([(u, 7, float(v)) for u, v in enumerate([1, 2, 3, 4])], "user_id long, film_id int, rating double")
    f = spark.createDataFrame([(7, "Seven")], "film_id int, title string")
    row = rec.film_stats(r, f).first()
    assert (row.n_ratings, row.mean_rating) == (4, 2.5)


def test_upsert_is_order_free_and_idempotent(spark, sf_medium):
    raw = spark.read.parquet(f"{sf_medium}/ratings.parquet")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    whole = clean_ratings(raw)
    ab = merge_ratings(clean_ratings(a), b)
    ba = merge_ratings(clean_ratings(b), a)
    twice = merge_ratings(ab, b)
    key = ["user_id", "film_id", "rating", "rated_at"]
    w = sorted(whole.select(*key).collect())
    assert sorted(ab.select(*key).collect()) == w
    assert sorted(ba.select(*key).collect()) == w
    assert sorted(twice.select(*key).collect()) == w


@pytest.mark.slow
def test_models_beat_mean(spark, data_root):
    d = f"{data_root}/sf0.1"
    out = films.rec_holdout_rmse(spark, d).first()
    assert out.test_rmse < out.baseline_rmse
    recs = films.film_recommendations(spark, d)
    cleaned = films.cleaned_ratings(spark, d)
    assert recs.join(cleaned, ["user_id", "film_id"]).count() == 0
    assert recs.where(F.col("n_ratings") <= 75).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count("*").alias("c")).where("m != c").count() == 0


def test_a_merge_rewrites_only_its_buckets(spark, sf_medium, tmp_path):
    raw = spark.read.parquet(f"{sf_medium}/ratings.parquet")
    few = raw.where("user_id = 7").limit(1).withColumn("rating", F.lit(2.0)).withColumn("rated_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    table = RatingsTable(spark, str(tmp_path / "ratings"), buckets=8)
    table.merge(raw.where("film_id % 3 = 0"))
    table.merge(raw.where("film_id % 3 > 0"))
    before = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(few)
        got = table.read()
        assert sorted(got.collect()) == sorted(clean_ratings(raw.unionByName(few)).collect())
    kept = before & set(got.inputFiles())
    assert len({f.split("bucket=")[1][0] for f in kept}) == 7


def test_rating_and_film_lines(spark, tmp_path):
    # Made-up lines with each kind of fault.
    good = ["1::10::3.5::99", "-2::11::4::99", "1::10::3.5::99", "3::12::1e0::"]
    bad = ["1::10::::99", "1::10::nan::99", "1::10::3", "1::10::3::9::9", "x::10::3::9", "1::1.5::3::9", "1::10::3d::9", "", "1::10::1e999::9"]
    for name, lines in (("r", good + bad), ("f", ["10::A: B:: the \"return\" é ::Drama|War", "11::::x", "no film"])):
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / name))
    out = films.rated_titles(spark, str(tmp_path / "r"), str(tmp_path / "f"), str(tmp_path / "out"))
    title = 'A: B:: the "return" é '
    want = [(1, 10, 3.5, title), (1, 10, 3.5, title), (-2, 11, 4.0, ""), (3, 12, 1.0, None)]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.value for r in written.where("not ok").collect()) == sorted(bad)


def test_parallel_rank_fits_equal_sequential(spark, sf_medium):
    c = films.choose_rank(spark, sf_medium)
    train = c.split.where(F.col("split") == "train")
    val = c.split.where(F.col("split") == "validation")
    for r in films.RANKS:
        alone = rec.rmse(rec.predict(rec.fit_als(train, r, films.ITERATIONS, films.REG), val)).first()["rmse"]
        assert alone == pytest.approx(c.val_rmse[r], rel=1e-9)


def test_rec_rmse_matches_its_predictions(spark, sf_medium):
    import math

    preds = films.rec_als_predict(spark, sf_medium).toPandas()
    got = {r.split: (r.n, r.rmse) for r in films.rec_rmse(spark, sf_medium).collect()}
    for split, part in preds.groupby("split"):
        want = math.sqrt(((part["rating"] - part["prediction"]) ** 2).mean())
        assert got[split][0] == len(part)
        assert got[split][1] == pytest.approx(want, rel=1e-9)


def _best(c, model, users, more_than, k):
    """Recommendations from predictions for all unrated pairs."""
    rows = c.split.toPandas()
    support = rows.groupby("film_id").size()
    fitting = support[support > more_than].index
    rated = rows.groupby("user_id")["film_id"].agg(set)
    pairs = [(int(u), int(f)) for u in users for f in fitting if f not in rated[u]]
    scored = rec.predict(model, c.split.sparkSession.createDataFrame(pairs, "user_id long, film_id int")).toPandas()
    scored = scored.sort_values(["user_id", "prediction", "film_id"], ascending=[True, False, True])
    return scored.groupby("user_id").head(k)


@pytest.mark.parametrize("film_block", [100_000, 100])
def test_blocks_give_the_best_of_all_predictions(spark, sf_medium, monkeypatch, film_block):
    monkeypatch.setattr(rec, "FILM_BLOCK", film_block)
    c = films.choose_rank(spark, sf_medium, ranks=(4,))
    users = sorted(r.user_id for r in c.split.where("split = 'train'").select("user_id").distinct().collect())[:30]
    asked = spark.createDataFrame([(u,) for u in [*users, users[0], -5]], "user_id long")
    got = rec.recommend(c.best_model, asked, c.split, rec.qualifying_films(c.split, 5), 7).toPandas().sort_values(["user_id", "rank"])
    want = _best(c, c.best_model, users, 5, 7)
    assert got["user_id"].tolist() == want["user_id"].tolist()
    assert got["prediction"].to_numpy() == pytest.approx(want["prediction"].to_numpy(), abs=1e-5)
    assert (got["film_id"].to_numpy() == want["film_id"].to_numpy()).mean() > 0.99  # but for near ties


def test_new_users_get_films_they_have_not_rated(spark, sf_medium, monkeypatch, tmp_path):
    monkeypatch.setattr(films, "MIN_SUPPORT", 10)
    raw = spark.read.parquet(f"{sf_medium}/ratings.parquet")
    new = raw.where("user_id % 20 = 0").withColumn("user_id", -1 - F.col("user_id"))
    out = films.recommend_to_new_users(raw.where("user_id % 20 != 0"), new, spark.read.parquet(f"{sf_medium}/films.parquet"), str(tmp_path / "new"))
    assert out.select("user_id").distinct().count() == new.where("rating is not null").select("user_id").distinct().count()
    assert out.join(new.where("rating is not null"), ["user_id", "film_id"]).isEmpty()
    assert spark.read.parquet(str(tmp_path / "new" / "errors")).first().test_rmse > 0
