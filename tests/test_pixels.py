import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import pca
from tessera.plans import pixels
from tests.oracle import assert_same

CASES = [
    ("ingest_pixel_series", pixels.INGEST_PIXEL_SERIES_SQL),
    ("series_fractional_change", pixels.SERIES_FRACTIONAL_CHANGE_SQL),
    ("series_high_variance", pixels.SERIES_HIGH_VARIANCE_SQL),
    ("series_range", pixels.SERIES_RANGE_SQL),
    ("series_sum_by_phase", pixels.SERIES_SUM_BY_PHASE_SQL),
    ("series_sum_by_block", pixels.SERIES_SUM_BY_BLOCK_SQL),
    ("series_linear_map", pixels.SERIES_LINEAR_MAP_SQL),
    ("pixel_local_correlation", pixels.PIXEL_LOCAL_CORRELATION_SQL),
    ("pca_center", pixels.PCA_CENTER_SQL),
    ("pca_column_means", pixels.PCA_COLUMN_MEANS_SQL),
    ("pca_covariance", pixels.PCA_COVARIANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_pixels_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(pixels, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(pixels, name)(spark, odd_dir), sql, odd_dir)


def _folded_numpy(spark, d):
    rows = pixels.ingest_pixel_series(spark, d).orderBy("x", "y").collect()
    raw = np.array([r.series for r in rows])
    s = (raw - raw.mean(axis=1, keepdims=True)) / raw.mean(axis=1, keepdims=True)
    return {
        "none": s,
        "phase": np.stack([s[:, j::20].sum(axis=1) for j in range(20)], axis=1),
        "block": s.reshape(len(s), 12, 20).sum(axis=2),
    }, [(r.x, r.y) for r in rows]


def test_pca_matches_numpy(spark, sf_medium):
    folds, keys = _folded_numpy(spark, sf_medium)
    fit = {(r.fold, r.component): r for r in pixels.pca_fit(spark, sf_medium).collect()}
    scores = {(r.x, r.y, r.fold): r for r in pixels.pixel_pca_scores(spark, sf_medium).collect()}
    for fold, x in folds.items():
        cov = np.cov(x, rowvar=False, bias=True)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        got_vals = [fit[(fold, c)].eigenvalue for c in range(1, x.shape[1] + 1)]
        assert np.allclose(got_vals, vals, atol=1e-10)
        for c in range(3):
            v = vecs[:, c] * np.sign(vecs[np.argmax(np.abs(vecs[:, c])), c])
            assert np.allclose(fit[(fold, c + 1)].loadings, v, atol=1e-8)
            proj = x @ v
            got = [getattr(scores[(kx, ky, fold)], f"pc{c + 1}") for kx, ky in keys]
            assert np.allclose(got, proj, atol=1e-8)
        assert fit[(fold, 4)].loadings is None
    ve = {(r.fold, r.k): r.fraction for r in pixels.pca_variance_explained(spark, sf_medium).collect()}
    vals = np.sort(np.linalg.eigvalsh(np.cov(folds["phase"], rowvar=False, bias=True)))[::-1]
    assert ve[("phase", 2)] == pytest.approx(vals[:2].sum() / vals.sum())


def test_reconstruct_and_polar(spark, sf_medium):
    folds, keys = _folded_numpy(spark, sf_medium)
    x = folds["phase"]
    mu = x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    c1 = vecs[:, np.argmax(vals)]
    c1 = c1 * np.sign(c1[np.argmax(np.abs(c1))])
    rec = {(r.x, r.y): r for r in pixels.pca_reconstruct(spark, sf_medium).collect()}
    for (kx, ky), row in zip(keys, x):
        sc = (row - mu) @ c1
        assert rec[(kx, ky)].score == pytest.approx(sc, abs=1e-8)
        assert np.allclose(rec[(kx, ky)].rebuilt, mu + sc * c1, atol=1e-8)
    import colorsys
    import math

    pol = pixels.series_polar_encoding(spark, sf_medium).collect()
    sc = {(r.x, r.y, r.fold): r for r in pixels.pixel_pca_scores(spark, sf_medium).collect()}
    for r in pol[:50]:
        s = sc[(r.x, r.y, r.fold)]
        scale = 3.0 if r.fold == "phase" else 2.0
        ang = ((math.atan2(-s.pc1, -s.pc2) + math.pi / 2) % (2 * math.pi)) / (2 * math.pi)
        mag = math.hypot(s.pc1, s.pc2)
        rgb = [min(max(c * scale, 0.0), 1.0) for c in colorsys.hsv_to_rgb(ang, 1.0, scale * mag)]
        assert (r.angle, r.magnitude) == pytest.approx((ang, mag))
        assert [r.r, r.g, r.b] == pytest.approx(rgb)


def test_pca_literal(spark):
    rows = [([float(4 * i + j) for j in range(4)],) for i in range(5)]
    df = spark.createDataFrame(rows, "v array<double>")
    fit = pca.fit_by_group(df, "v")["all"]
    assert fit.eigenvalues == pytest.approx([128.0, 0, 0, 0], abs=1e-9)
    assert np.allclose(np.abs(fit.components[:, 0]), 0.5)
    first = df.select(pca.scores(F.col("v"), fit, 1)[0].alias("s")).first().s
    assert abs(first) == pytest.approx(3.0)
