"""Song release-year regression over ``song_points`` (``point_id``, ``line``).

Lines are ``year,f1,...,f12``. Labels are shifted by the least label of all
good points before the seeded 8:1:1 split. Fits use the moment statistics
of :mod:`tessera.operators.regression`, so each job scans the points once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as lr
from tessera.operators.relational import hash_split
from tessera.sources.points import parse_points
from tessera.session import job_folder
from tessera.sources.tables import Parsed, read_table

SPLITS = ("train", "validation", "test")
RIDGE_ITERS = 500
RIDGE_STEP = 1.0
RIDGE_REG = 0.1
GRID_REGS = (1e-10, 1e-5, 1.0)
SWEEP_STEPS = (1e-5, 10.0)
SWEEP_ITERS = (500, 5)
INTERACTION_REG = 1e-10
DESCENT_ITERS = 50


def parsed_points(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_points(read_table(spark, data_dir, "song_points"), n_features=12)


def ingest_song_points(spark, data_dir):
    return parsed_points(spark, data_dir).good


def write_song_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Parsed:
    """Write the parsed points and the quarantined lines; return both as written."""
    return parsed_points(spark, data_dir).write(out_dir or job_folder(spark, "song_points"))


def ingest_song_points_job(spark, data_dir):
    """Parsed points, from the written table."""
    return write_song_points(spark, data_dir).good


def song_label_range(spark, data_dir):
    return ingest_song_points(spark, data_dir).agg(F.min("label").alias("min_label"), F.max("label").alias("max_label"))


def song_label_counts(spark, data_dir):
    return ingest_song_points(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def song_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_points(ingest_song_points(spark, data_dir))


def split_points(points: DataFrame) -> DataFrame:
    """Shift labels by the global least label, then split 8:1:1 by md5('42:' || point_id)."""
    lo = points.agg(F.min("label").alias("__lo"))
    shifted = points.crossJoin(F.broadcast(lo)).select(
        "point_id", (F.col("label") - F.col("__lo")).alias("label"), "features"
    )
    key = F.concat(F.lit("42:"), F.col("point_id").cast("string"))
    return hash_split(shifted, key, (8, 1, 1), SPLITS)


def _split_moments(spark, data_dir, features=None) -> dict:
    split = song_split(spark, data_dir)
    if features is not None:
        split = split.withColumn("features", features(F.col("features")))
    return lr.moments_by_group(split, "features", "label", "split")


def _empty(m: dict, name: str) -> lr.Moments:
    if name in m:
        return m[name]
    any_m = next(iter(m.values()))
    return lr.Moments(0, np.zeros_like(any_m.xtx), np.zeros_like(any_m.xty), 0.0, 0.0)



def reg_mean_baseline(spark, data_dir):
    split = song_split(spark, data_dir)
    m = split.where(F.col("split") == "train").agg(F.avg("label").alias("__m"))
    return (
        split.crossJoin(F.broadcast(m))
        .groupBy("split")
        .agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("__m"), 2))).alias("rmse"))
    )


def reg_gradient_step(spark, data_dir):
    train = _empty(_split_moments(spark, data_dir), "train").without_intercept()
    grad = -train.xty
    return spark.createDataFrame([(i, float(g)) for i, g in enumerate(grad)], "idx int, gradient double")


def reg_gradient_descent(spark, data_dir):
    train = _empty(_split_moments(spark, data_dir), "train")
    rows = [(t, float(e), [float(x) for x in w]) for t, e, w in lr.plain_descent(train, DESCENT_ITERS)]
    return spark.createDataFrame(rows, "iteration int, rmse double, weights array<double>")


def ridge_weights(spark, data_dir) -> np.ndarray:
    return lr.ridge_descent(_empty(_split_moments(spark, data_dir), "train"), RIDGE_ITERS, RIDGE_STEP, RIDGE_REG)


def reg_ridge_fit(spark, data_dir):
    v = ridge_weights(spark, data_dir)
    terms = [f"w{i + 1}" for i in range(len(v) - 1)] + ["intercept"]
    return spark.createDataFrame([(t, float(x)) for t, x in zip(terms, v)], "term string, weight double")


def _grid(m: dict) -> tuple[list[float], int]:
    train, val = _empty(m, "train"), _empty(m, "validation")
    fits = lr.ridge_candidates(train, RIDGE_ITERS, [(RIDGE_STEP, r) for r in GRID_REGS])
    errs = [val.rmse(v) for v in fits]
    best = min(range(len(errs)), key=lambda i: (np.nan_to_num(errs[i], nan=np.inf), i))
    return errs, best


def reg_grid_search(spark, data_dir):
    errs, best = _grid(_split_moments(spark, data_dir))
    rows = [(r, float(e), i == best) for i, (r, e) in enumerate(zip(GRID_REGS, errs))]
    return spark.createDataFrame(rows, "reg double, val_rmse double, is_best boolean")


def reg_step_sweep(spark, data_dir):
    m = _split_moments(spark, data_dir)
    _, best = _grid(m)
    reg = GRID_REGS[best]
    train, val = _empty(m, "train"), _empty(m, "validation")
    rows = [
        (step, iters, float(val.rmse(lr.ridge_descent(train, iters, step, reg))))
        for step in SWEEP_STEPS
        for iters in SWEEP_ITERS
    ]
    return spark.createDataFrame(rows, "step double, iterations int, val_rmse double")


def reg_interactions(spark, data_dir):
    return song_split(spark, data_dir).select("point_id", "label", "split", lr.interactions(F.col("features")).alias("features"))


def reg_interaction_model(spark, data_dir):
    m = _split_moments(spark, data_dir, lr.interactions)
    v = lr.ridge_descent(_empty(m, "train"), RIDGE_ITERS, RIDGE_STEP, INTERACTION_REG)
    rows = [(s, float(_empty(m, s).rmse(v))) for s in ("validation", "test")]
    return spark.createDataFrame(rows, "split string, rmse double")


def reg_residuals(spark, data_dir):
    v = ridge_weights(spark, data_dir)
    val = song_split(spark, data_dir).where(F.col("split") == "validation")
    pred = lr.predict(F.col("features"), v)
    return val.select("point_id", "label", pred.alias("prediction")).withColumn(
        "squared_error", F.pow(F.col("label") - F.col("prediction"), 2)
    )


def song_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, tuned ridge and interaction models on validation and test. Points
    and quarantined lines are written first, and the models read them."""
    split = split_points(write_song_points(spark, data_dir).good)
    base = lr.moments_by_group(split, "features", "label", "split")
    inter = lr.moments_by_group(split.withColumn("features", lr.interactions(F.col("features"))), "features", "label", "split")
    train = _empty(base, "train")
    mean = train.sum_y / train.n if train.n else float("nan")
    _, best = _grid(base)
    ridge = lr.ridge_descent(train, RIDGE_ITERS, RIDGE_STEP, GRID_REGS[best])
    inter_v = lr.ridge_descent(_empty(inter, "train"), RIDGE_ITERS, RIDGE_STEP, INTERACTION_REG)
    const = np.zeros(train.d)
    const[-1] = mean
    rows = []
    for s in ("validation", "test"):
        rows.append(("baseline", s, float(_empty(base, s).rmse(const))))
        rows.append(("ridge", s, float(_empty(base, s).rmse(ridge))))
        rows.append(("interactions", s, float(_empty(inter, s).rmse(inter_v))))
    return spark.createDataFrame(rows, "model string, split string, rmse double")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

_NUM = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"

SONG_POINTS_SQL = rf"""
WITH parts AS (
  SELECT point_id, line, list_transform(string_split(line, ','), lambda s: try_cast(s AS DOUBLE)) AS v
  FROM song_points
), good AS (
  SELECT point_id, v[1] AS label, v[2:13] AS features FROM parts
  WHERE regexp_full_match(line, '{_NUM}(,{_NUM}){{12}}')
    AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))
), split AS (
  SELECT point_id, label - (SELECT min(label) FROM good) AS label, features,
         CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || point_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM good)
)
"""

INGEST_SONG_POINTS_SQL = SONG_POINTS_SQL + "SELECT point_id, label, features FROM good"
SONG_LABEL_RANGE_SQL = SONG_POINTS_SQL + "SELECT min(label) AS min_label, max(label) AS max_label FROM good"
SONG_LABEL_COUNTS_SQL = SONG_POINTS_SQL + "SELECT label, count(*)::BIGINT AS n FROM good GROUP BY 1"
SONG_SPLIT_SQL = SONG_POINTS_SQL + "SELECT point_id, label, features, split FROM split"
REG_MEAN_BASELINE_SQL = SONG_POINTS_SQL + """
SELECT split, sqrt(avg(power(label - (SELECT avg(label) FROM split WHERE split = 'train'), 2))) AS rmse
FROM split GROUP BY 1"""
REG_GRADIENT_STEP_SQL = SONG_POINTS_SQL + """
SELECT (i - 1)::INTEGER AS idx, -sum(label * features[i]) AS gradient
FROM split, range(1, 13) t(i) WHERE split = 'train' GROUP BY i"""
REG_INTERACTIONS_SQL = SONG_POINTS_SQL + """
SELECT point_id, label, split,
       list_concat(features, flatten(list_transform(features, lambda a: list_transform(features, lambda b: a * b)))) AS features
FROM split"""
