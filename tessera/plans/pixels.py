"""Pixel fluorescence series and their principal components.

Reads ``pixel_series`` (``series_id``, ``line``: ``x y v1 ... v240``). Each
series is rescaled to fractional change from its own mean and optionally
folded by stimulus phase (period 20) or time block (20 samples) before PCA.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pca
from tessera.operators import series as ts
from tessera.operators.surroundings import local_correlation
from tessera.sources.pixels import parse_series
from tessera.session import job_folder
from tessera.sources.tables import Parsed, read_table

LENGTH = 240
PERIOD = 20
BLOCK = 20
K = 3
FOLDS = ("none", "phase", "block")
POLAR_SCALE = {"none": 2.0, "phase": 3.0, "block": 2.0}
STD_THRESHOLD = 100.0


def parsed_pixels(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_series(read_table(spark, data_dir, "pixel_series"), LENGTH)


def ingest_pixel_series(spark, data_dir):
    return parsed_pixels(spark, data_dir).good


def ingest_pixel_series_job(spark, data_dir, out_dir: str | None = None):
    """Write the parsed series and the quarantine; return the written series."""
    return parsed_pixels(spark, data_dir).write(out_dir or job_folder(spark, "pixel_series")).good


def rescaled(spark, data_dir) -> DataFrame:
    return ingest_pixel_series(spark, data_dir).select("x", "y", ts.fractional_change(F.col("series")).alias("series"))


def series_fractional_change(spark, data_dir):
    return rescaled(spark, data_dir)


def series_high_variance(spark, data_dir):
    raw = ingest_pixel_series(spark, data_dir)
    return raw.select("x", "y", ts.population_std(F.col("series")).alias("std")).where(F.col("std") > STD_THRESHOLD)


def pixel_local_correlation(spark, data_dir):
    """How closely each pixel follows those next to it, which shows where active cells lie."""
    return local_correlation(ingest_pixel_series(spark, data_dir))


def series_range(spark, data_dir):
    raw = ingest_pixel_series(spark, data_dir)
    s = ts.fractional_change(F.col("series"))
    return raw.agg(
        F.min(F.array_min("series")).alias("raw_min"),
        F.max(F.array_max("series")).alias("raw_max"),
        F.min(F.array_min(s)).alias("scaled_min"),
        F.max(F.array_max(s)).alias("scaled_max"),
    )


def series_sum_by_phase(spark, data_dir):
    return rescaled(spark, data_dir).select("x", "y", ts.sum_by_phase(F.col("series"), PERIOD).alias("folded"))


def series_sum_by_block(spark, data_dir):
    return rescaled(spark, data_dir).select("x", "y", ts.sum_by_block(F.col("series"), BLOCK).alias("folded"))


def block_matrix(spark, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """The (length / block) x length 0/1 matrix summing consecutive blocks,
    as an ``(i, j, coef)`` table generated by Spark from the rule j div block = i."""
    return spark.range(length).select(
        (F.col("id") / block).cast("int").alias("i"), F.col("id").cast("int").alias("j"), F.lit(1.0).alias("coef")
    )


def series_linear_map(spark, data_dir):
    """Each rescaled series mapped by the block-summing matrix (a linear map
    given as a table); equals the block fold."""
    return ts.linear_map(rescaled(spark, data_dir), ["x", "y"], "series", block_matrix(spark))


def folded(spark, data_dir) -> DataFrame:
    """``(x, y, fold, vec)``: each rescaled series once per fold."""
    s = F.col("series")
    per_fold = F.array(
        F.struct(F.lit("none").alias("fold"), s.alias("vec")),
        F.struct(F.lit("phase").alias("fold"), ts.sum_by_phase(s, PERIOD).alias("vec")),
        F.struct(F.lit("block").alias("fold"), ts.sum_by_block(s, BLOCK).alias("vec")),
    )
    return rescaled(spark, data_dir).select("x", "y", F.explode(per_fold).alias("f")).select(
        "x", "y", F.col("f.fold").alias("fold"), F.col("f.vec").alias("vec")
    )


def fits(spark, data_dir) -> tuple[DataFrame, dict[str, pca.PcaFit]]:
    data = folded(spark, data_dir).checkpoint(eager=True)
    return data, pca.fit_by_group(data, "vec", "fold")


def pca_center(spark, data_dir):
    """Rescaled series minus the column means over all pixels."""
    data = rescaled(spark, data_dir)
    means = data.select(F.posexplode("series").alias("pos", "v")).groupBy("pos").agg(F.avg("v").alias("m"))
    mean_vec = means.agg(F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("__mv")).select(
        F.transform("__mv", lambda s: s["m"]).alias("__mu")
    )
    # ``mean_vec`` is one row (a global aggregate), attached as a broadcast scalar.
    return data.crossJoin(F.broadcast(mean_vec)).select(
        "x", "y", F.zip_with("series", "__mu", lambda v, m: v - m).alias("series")
    )


def pca_column_means(spark, data_dir):
    data = folded(spark, data_dir)
    return data.select("fold", F.posexplode("vec").alias("pos", "v")).groupBy("fold", F.col("pos").cast("int").alias("pos")).agg(
        F.avg("v").alias("mean")
    )


def pca_covariance(spark, data_dir):
    data = rescaled(spark, data_dir)
    fit = pca.fit_by_group(data, "series")["all"]
    d = fit.cov.shape[0]
    i, j = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
    frame = pd.DataFrame({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "cov": fit.cov.ravel()})
    return spark.createDataFrame(frame)


def pca_fit(spark, data_dir):
    _, fitted = fits(spark, data_dir)
    rows = []
    for fold in FOLDS:
        if fold not in fitted:
            continue
        f = fitted[fold]
        for c, ev in enumerate(f.eigenvalues, start=1):
            load = [float(x) for x in f.components[:, c - 1]] if c <= K else None
            rows.append((fold, c, float(ev), load))
    return spark.createDataFrame(rows, "fold string, component int, eigenvalue double, loadings array<double>")


def pca_variance_explained(spark, data_dir):
    _, fitted = fits(spark, data_dir)
    rows = [(fold, k, pca.variance_explained(fitted[fold], k)) for fold in FOLDS if fold in fitted for k in (1, 2, 3)]
    return spark.createDataFrame(rows, "fold string, k int, fraction double")


def _scored(data: DataFrame, fitted: dict) -> DataFrame:
    parts = []
    for fold in FOLDS:
        if fold not in fitted:
            continue
        pcs = pca.scores(F.col("vec"), fitted[fold], K)
        parts.append(
            data.where(F.col("fold") == fold).select(
                "x", "y", "fold", *[p.alias(f"pc{i + 1}") for i, p in enumerate(pcs)]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pixel_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three principal-component scores per pixel for each fold."""
    data, fitted = fits(spark, data_dir)
    return _scored(data, fitted)


def pca_reconstruct(spark, data_dir):
    data, fitted = fits(spark, data_dir)
    f = fitted["phase"]
    c1 = [float(x) for x in f.components[:, 0]]
    mu = [float(x) for x in f.mean]
    centred = F.zip_with(F.col("vec"), F.array(*[F.lit(m) for m in mu]), lambda a, b: a - b)
    score = F.aggregate(F.zip_with(centred, F.array(*[F.lit(c) for c in c1]), lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    rebuild = lambda score: F.zip_with(F.array(*[F.lit(m) for m in mu]), F.array(*[F.lit(c) for c in c1]), lambda m, c: m + score * c)
    both = ts.once(score, lambda s: F.struct(s.alias("score"), rebuild(s).alias("rebuilt")))
    return data.where(F.col("fold") == "phase").select("x", "y", both.alias("both")).select("x", "y", "both.score", "both.rebuilt")


def series_polar_encoding(spark, data_dir):
    data, fitted = fits(spark, data_dir)
    scored = _scored(data, fitted)
    scale = F.when(F.col("fold") == "phase", F.lit(POLAR_SCALE["phase"])).otherwise(F.lit(POLAR_SCALE["none"]))
    enc = ts.polar_colour(F.col("pc1"), F.col("pc2"), scale)
    return scored.select("x", "y", "fold", *[c.alias(n) for n, c in enc.items()])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

PIXEL_SERIES_SQL = r"""
WITH parts AS (
  SELECT series_id, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p FROM pixel_series
), good AS (
  SELECT p[1]::INTEGER AS x, p[2]::INTEGER AS y, list_transform(p[3:], lambda s: s::DOUBLE) AS series FROM parts
  WHERE len(p) = 242 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND list_bool_and(list_transform(p[3:], lambda s: regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
), scaled AS (
  SELECT x, y, series, list_transform(series, lambda v: (v - list_avg(series)) / list_avg(series)) AS s FROM good
)
"""

INGEST_PIXEL_SERIES_SQL = PIXEL_SERIES_SQL + "SELECT x, y, series FROM good"
SERIES_FRACTIONAL_CHANGE_SQL = PIXEL_SERIES_SQL + "SELECT x, y, s AS series FROM scaled"
SERIES_HIGH_VARIANCE_SQL = PIXEL_SERIES_SQL + """
SELECT x, y, sqrt(list_sum(list_transform(series, lambda v: (v - list_avg(series)) ^ 2)) / len(series)) AS std
FROM good WHERE sqrt(list_sum(list_transform(series, lambda v: (v - list_avg(series)) ^ 2)) / len(series)) > 100"""
PIXEL_LOCAL_CORRELATION_SQL = PIXEL_SERIES_SQL + """
, centred AS (SELECT x, y, list_min(series) < list_max(series) AS varies, list_transform(series, lambda v: v - list_avg(series)) AS c FROM good)
, pairs AS (
  SELECT a.x, a.y, list_inner_product(a.c, b.c) / sqrt(list_inner_product(a.c, a.c) * list_inner_product(b.c, b.c)) AS r
  FROM centred a JOIN centred b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND (a.x, a.y) <> (b.x, b.y)
  WHERE a.varies AND b.varies)
SELECT x, y, count(r)::INTEGER AS n_neighbours, avg(r) AS mean_correlation FROM good LEFT JOIN pairs USING (x, y) GROUP BY x, y"""
PCA_CENTER_SQL = PIXEL_SERIES_SQL + """
, e AS (SELECT x, y, (generate_subscripts(s, 1) - 1) AS pos, unnest(s) AS v FROM scaled)
, m AS (SELECT pos, avg(v) AS mu FROM e GROUP BY pos)
SELECT x, y, list(v - mu ORDER BY pos) AS series FROM e JOIN m USING (pos) GROUP BY x, y"""
SERIES_RANGE_SQL = PIXEL_SERIES_SQL + """
SELECT min(list_min(series)) AS raw_min, max(list_max(series)) AS raw_max,
       min(list_min(s)) AS scaled_min, max(list_max(s)) AS scaled_max FROM scaled"""
SERIES_SUM_BY_PHASE_SQL = PIXEL_SERIES_SQL + """
SELECT x, y, list_transform(range(20), lambda j: list_sum(list_filter(s, lambda v, i: (i - 1) % 20 = j))) AS folded FROM scaled"""
SERIES_SUM_BY_BLOCK_SQL = PIXEL_SERIES_SQL + """
SELECT x, y, list_transform(range(12), lambda j: list_sum(s[j * 20 + 1 : j * 20 + 20])) AS folded FROM scaled"""
SERIES_LINEAR_MAP_SQL = PIXEL_SERIES_SQL + """
SELECT x, y, list_transform(range(12), lambda j: list_sum(s[j * 20 + 1 : j * 20 + 20])) AS mapped FROM scaled"""
PCA_COLUMN_MEANS_SQL = PIXEL_SERIES_SQL + """
, folds AS (
  SELECT 'none' AS fold, s AS vec FROM scaled
  UNION ALL SELECT 'phase', list_transform(range(20), lambda j: list_sum(list_filter(s, lambda v, i: (i - 1) % 20 = j))) FROM scaled
  UNION ALL SELECT 'block', list_transform(range(12), lambda j: list_sum(s[j * 20 + 1 : j * 20 + 20])) FROM scaled
)
SELECT fold, (generate_subscripts(vec, 1) - 1)::INTEGER AS pos, unnest(vec) AS v FROM folds"""
PCA_COLUMN_MEANS_SQL = f"""
SELECT fold, pos, avg(v) AS mean FROM ({PCA_COLUMN_MEANS_SQL}) GROUP BY fold, pos"""
PCA_COVARIANCE_SQL = PIXEL_SERIES_SQL + """
, cells AS (SELECT row_number() OVER () AS rid, s FROM scaled)
, e AS (SELECT rid, (generate_subscripts(s, 1) - 1)::INTEGER AS i, unnest(s) AS v FROM cells)
, m AS (SELECT i, avg(v) AS mu FROM e GROUP BY i)
, c AS (SELECT e.rid, e.i, e.v - m.mu AS c FROM e JOIN m USING (i))
SELECT a.i, b.i AS j, sum(a.c * b.c) / (SELECT count(*) FROM cells) AS cov
FROM c a JOIN c b USING (rid) GROUP BY a.i, b.i"""
