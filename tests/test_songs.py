from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import regression as lr
from tessera.plans import songs
from tessera.sources.points import parse_points
from tests.oracle import assert_same

CASES = [
    ("ingest_song_points", songs.INGEST_SONG_POINTS_SQL),
    ("song_label_range", songs.SONG_LABEL_RANGE_SQL),
    ("song_label_counts", songs.SONG_LABEL_COUNTS_SQL),
    ("song_split", songs.SONG_SPLIT_SQL),
    ("reg_mean_baseline", songs.REG_MEAN_BASELINE_SQL),
    ("reg_gradient_step", songs.REG_GRADIENT_STEP_SQL),
    ("reg_interactions", songs.REG_INTERACTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_songs_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(songs, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(songs, name)(spark, odd_dir), sql, odd_dir)


def _train_arrays(spark, d):
    rows = songs.song_split(spark, d).where("split = 'train'").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    return x, y


def _split_arrays(spark, d, split):
    rows = songs.song_split(spark, d).where(F.col("split") == split).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_descent_matches_row_by_row_numpy(spark, sf_medium):
    x, y = _train_arrays(spark, sf_medium)
    w = np.zeros(12)
    want = []
    for t in range(1, 51):
        err = np.sqrt(np.mean((x @ w - y) ** 2))
        grad = sum((w @ xi - yi) * xi for xi, yi in zip(x, y))
        w = w - grad / (len(y) * np.sqrt(t))
        want.append((t, err, w.copy()))
    got = songs.reg_gradient_descent(spark, sf_medium).orderBy("iteration").collect()
    for g, (t, err, wt) in zip(got, want):
        assert g.iteration == t
        assert g.rmse == pytest.approx(err, rel=1e-9)
        assert np.allclose(g.weights, wt, rtol=1e-9, atol=1e-12)


def test_ridge_matches_row_by_row_numpy(spark, sf_medium):
    x, y = _train_arrays(spark, sf_medium)
    xa = np.hstack([x, np.ones((len(y), 1))])
    v = np.zeros(13)
    v[-1] = 1.0
    for t in range(1, 501):
        eta = 1.0 / np.sqrt(t)
        grad = xa.T @ (xa @ v - y)
        v = v * (1 - eta * 0.1) - eta * grad / len(y)
    got = {r.term: r.weight for r in songs.reg_ridge_fit(spark, sf_medium).collect()}
    assert got["intercept"] == pytest.approx(v[-1], rel=1e-8)
    assert [got[f"w{i}"] for i in range(1, 13)] == pytest.approx(list(v[:-1]), rel=1e-8, abs=1e-10)
    res = songs.reg_residuals(spark, sf_medium).collect()
    xv, yv = _split_arrays(spark, sf_medium, "validation")
    pred = np.hstack([xv, np.ones((len(yv), 1))]) @ v
    assert sorted(r.prediction for r in res) == pytest.approx(sorted(pred), rel=1e-8)
    grid = {r.reg: r.val_rmse for r in songs.reg_grid_search(spark, sf_medium).collect()}
    assert len(grid) == 3


def test_models_beat_baseline(spark, sf_medium):
    out = {(r.model, r.split): r.rmse for r in songs.song_year_model(spark, sf_medium).collect()}
    for s in ("validation", "test"):
        assert out[("ridge", s)] < out[("baseline", s)]
        assert out[("interactions", s)] < out[("baseline", s)]


def _exact_descent(m, iters, step, reg):
    """The same steps with 120 decimal digits, so that rounding can't grow."""
    with localcontext() as context:
        context.prec = 120
        number = np.vectorize(lambda x: Decimal(float(x)), otypes=[object])
        g, b, v = number(m.xtx), number(m.xty), number(np.eye(m.d)[-1])
        for t in range(1, iters + 1):
            eta = Decimal(step) / Decimal(t).sqrt()
            v = v * (1 - eta * Decimal(reg)) - eta * (g @ v - b) / m.n
        return v.astype(np.float64)


def test_step_sweep_is_free_of_rounding_noise(spark, sf_medium):
    moments = lr.moments_by_group(songs.song_split(spark, sf_medium), "features", "label", "split")
    reg = [r.reg for r in songs.reg_grid_search(spark, sf_medium).collect() if r.is_best][0]
    got = {(r.step, r.iterations): r.val_rmse for r in songs.reg_step_sweep(spark, sf_medium).collect()}
    assert set(got) == {(1e-5, 500), (1e-5, 5), (10.0, 500), (10.0, 5)}
    for (step, iters), error in got.items():
        assert error == pytest.approx(moments["validation"].rmse(_exact_descent(moments["train"], iters, step, reg)), rel=1e-6)


def test_interaction_model_matches_numpy(spark, sf_medium):
    arrays = {}
    for split in ("train", "validation", "test"):
        x, y = _split_arrays(spark, sf_medium, split)
        pairs = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        arrays[split] = np.hstack([x, pairs, np.ones((len(x), 1))]), y
    x, y = arrays["train"]
    v = np.eye(x.shape[1])[-1]
    for t in range(1, songs.RIDGE_ITERS + 1):
        eta = songs.RIDGE_STEP / np.sqrt(t)
        v = v * (1 - eta * songs.INTERACTION_REG) - eta * (x.T @ (x @ v - y)) / len(y)
    got = {r.split: r.rmse for r in songs.reg_interaction_model(spark, sf_medium).collect()}
    assert set(got) == {"validation", "test"}
    for split, error in got.items():
        x, y = arrays[split]
        assert error == pytest.approx(np.sqrt(np.mean((x @ v - y) ** 2)), rel=1e-7)


def test_literal_cases(spark):
    df = spark.createDataFrame([(3.0, 1.0), (1.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    r = df.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0]
    assert r == pytest.approx(1.29099444874)
    pts = spark.createDataFrame([([1.0, 0.5],), ([0.5, 0.5],)], "features array<double>")
    preds = [r.p for r in pts.select(lr.predict(F.col("features"), np.array([1.0, 1.5, 0.0])).alias("p")).collect()]
    assert preds == pytest.approx([1.75, 1.25])
    one = spark.createDataFrame([([3.0, 1.0, 4.0], 2.0)], "features array<double>, label double")
    m = lr.moments_by_group(one, "features", "label")["all"].without_intercept()
    assert list(m.xtx @ np.ones(3) - m.xty) == pytest.approx([18.0, 6.0, 24.0])
    two = spark.createDataFrame([([2.0, 3.0],)], "features array<double>")
    assert two.select(lr.interactions(F.col("features"))).first()[0] == [2.0, 3.0, 4.0, 6.0, 6.0, 9.0]


def test_point_grammar(spark):
    # Made-up lines: good, one field short, empty field, nan, space after a comma.
    good = "2001.0," + ",".join(["0.5"] * 12)
    lines = [(1, good), (2, "2001.0," + ",".join(["0.5"] * 11)), (3, "2001.0,," + ",".join(["0.5"] * 11)),
             (4, "2001.0,nan," + ",".join(["0.5"] * 11)), (5, "2001.0, 0.5," + ",".join(["0.5"] * 11)), (6, good)]
    parsed = parse_points(spark.createDataFrame(lines, "point_id long, line string"))
    assert sorted(r.point_id for r in parsed.good.collect()) == [1, 6]
    assert sorted(r.point_id for r in parsed.bad.collect()) == [2, 3, 4, 5]
