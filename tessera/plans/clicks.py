"""Click prediction jobs over ``click_log`` (``line_id``, ``line``).

Good lines are split 8:1:1 by md5('42:' || line_id). Two encodings are
built from training lines only: a one-hot dictionary of (feature, value)
pairs and MD5 feature hashing into 2^15 buckets. Logistic models are fit by
full-batch descent (:func:`tessera.operators.clicks.logistic_descent`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import log_loss_term
from tessera.operators import clicks as ctr
from tessera.operators.relational import hash_split, ordered_prefix
from tessera.sources.clicks import long_features, parse_click_lines
from tessera.session import job_folder
from tessera.sources.tables import Parsed, read_table

SPLITS = ("train", "validation", "test")
BUCKETS = 2**15
ONEHOT_ITERS = 50
ONEHOT_STEP = 10.0
ONEHOT_REG = 1e-6
GRID = ((1.0, 1e-6), (1.0, 1e-3), (10.0, 1e-6), (10.0, 1e-3))
HASHED_ITERS = 500


def parsed_clicks(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_click_lines(read_table(spark, data_dir, "click_log"))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines with ``split``, wide form ``(line_id, label, fields, split)``."""
    return _split(parsed_clicks(spark, data_dir).good)


def _split(good: DataFrame) -> DataFrame:
    return hash_split(good, F.concat(F.lit("42:"), F.col("line_id").cast("string")), (8, 1, 1), SPLITS)


def write_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Parsed:
    """Write the parsed lines and the quarantined ones; return both as written."""
    return parsed_clicks(spark, data_dir).write(out_dir or job_folder(spark, "click_log"))


def ingest_click_log(spark, data_dir, out_dir: str | None = None):
    """One row per line and field, from the written lines."""
    written = write_clicks(spark, data_dir, out_dir)
    return long_features(written.good).select("line_id", "label", "feature_id", "value")


def click_split(spark, data_dir):
    return split_lines(spark, data_dir).select("line_id", "label", "split")


def click_running_rate(spark, data_dir):
    good = parsed_clicks(spark, data_dir).good.select("line_id", "label")
    run = ordered_prefix(good, ["line_id"], index_col="idx", sum_cols=["label"])
    return run.select(
        "line_id",
        F.col("label_running").cast("bigint").alias("clicks_so_far"),
        (F.col("idx") + 1).cast("bigint").alias("lines_so_far"),
        (F.col("label_running") / (F.col("idx") + 1)).alias("rate"),
    )


def ctr_cardinality(spark, data_dir):
    feats = long_features(parsed_clicks(spark, data_dir).good)
    return feats.groupBy("feature_id").agg(F.count_distinct("value").alias("n_values"))


@dataclass
class OneHot:
    lines: DataFrame
    dictionary: DataFrame
    size: int
    encoded: DataFrame


def onehot(spark, data_dir) -> OneHot:
    lines = split_lines(spark, data_dir).checkpoint(eager=True)
    feats = long_features(lines, keep=("split",))
    dictionary = ctr.onehot_dictionary(feats.where(F.col("split") == "train"))
    size = dictionary.count()
    encoded = ctr.onehot_encode(feats, dictionary, size, ["line_id", "label", "split"])
    return OneHot(lines, dictionary, size, encoded)


def ctr_onehot_dictionary(spark, data_dir):
    return onehot(spark, data_dir).dictionary


def ctr_onehot_encode(spark, data_dir):
    return onehot(spark, data_dir).encoded


def ctr_onehot_encode_train(spark, data_dir):
    """Training lines encoded strictly: every value must be in the dictionary
    (true by construction), so an unseen value would be an error."""
    oh = onehot(spark, data_dir)
    feats = long_features(oh.lines.where(F.col("split") == "train"), keep=("split",))
    return ctr.onehot_encode(feats, oh.dictionary, oh.size, ["line_id", "label", "split"], strict=True)


def ctr_frequency_buckets(spark, data_dir):
    lines = split_lines(spark, data_dir).where(F.col("split") == "train")
    return ctr.frequency_buckets(long_features(lines))


def hashed(spark, data_dir) -> DataFrame:
    return ctr.hashed_features(split_lines(spark, data_dir), BUCKETS)


def ctr_hash_features(spark, data_dir):
    h = hashed(spark, data_dir)
    return h.select("line_id", "label", F.explode(F.arrays_zip("idx", "val")).alias("z")).select(
        "line_id", "label", F.col("z.idx").alias("bucket"), F.col("z.val").alias("n")
    )


def ctr_sparsity(spark, data_dir):
    h = hashed(spark, data_dir).where(F.col("split") == "train")
    return h.agg(F.avg(F.size("idx") / F.lit(float(BUCKETS))).alias("density"))


def _onehot_training(oh: OneHot) -> DataFrame:
    return oh.encoded.select(
        "line_id", "label", "split", F.col("indices").alias("idx"), F.transform("indices", lambda _: F.lit(1.0)).alias("val")
    )


def onehot_model(spark, data_dir) -> tuple[OneHot, np.ndarray]:
    oh = onehot(spark, data_dir)
    data = _onehot_training(oh)
    w = ctr.logistic_descent(data.where(F.col("split") == "train"), oh.size, [(ONEHOT_STEP, ONEHOT_REG)], ONEHOT_ITERS)
    if isinstance(w, DataFrame):
        # Too large to broadcast: keep the single candidate's weight table.
        return oh, w.where(F.col("c") == 0).select("idx", "w")
    return oh, w[0]


def ctr_logistic_fit(spark, data_dir):
    oh, w = onehot_model(spark, data_dir)
    if isinstance(w, DataFrame):
        weights = w.select("idx", F.col("w").alias("weight"))
    else:
        weights = spark.createDataFrame(pd.DataFrame({"idx": np.arange(oh.size + 1, dtype=np.int32), "weight": w}))
    rows = oh.dictionary.join(weights, "idx").select("feature_id", "value", "weight")
    intercept = weights.where(F.col("idx") == oh.size).select(
        F.lit(None).cast("int").alias("feature_id"), F.lit(None).cast("string").alias("value"), "weight"
    )
    return rows.unionByName(intercept)


def _validation_scores(spark, data_dir) -> DataFrame:
    oh, w = onehot_model(spark, data_dir)
    val = _onehot_training(oh).where(F.col("split") == "validation")
    return ctr.score(val, w, ["line_id", "label"])


def ctr_validation_scores(spark, data_dir):
    return _validation_scores(spark, data_dir).select("line_id", "label", "p")


def ctr_roc_curve(spark, data_dir):
    scored = _validation_scores(spark, data_dir).checkpoint(eager=True)
    return ctr.roc_curve(scored)


def _train_rate(lines: DataFrame) -> float:
    return lines.where(F.col("split") == "train").agg(F.avg("label")).first()[0]


def ctr_baseline_loss(spark, data_dir):
    lines = split_lines(spark, data_dir)
    rate = lines.where(F.col("split") == "train").agg(F.avg("label").alias("rate"))
    return (
        lines.crossJoin(F.broadcast(rate))
        .groupBy("split")
        .agg(F.first("rate").alias("rate"), F.avg(log_loss_term(F.col("rate"), F.col("label"))).alias("log_loss"))
    )


@dataclass
class HashedGrid:
    data: DataFrame
    weights: np.ndarray
    losses: list[float]
    best: int


def hashed_grid(good: DataFrame, grid=GRID, iters: int = HASHED_ITERS) -> HashedGrid:
    """Fit all candidates together and choose by validation log loss."""
    data = ctr.hashed_features(_split(good), BUCKETS).select("line_id", "label", "split", "idx", "val").checkpoint(eager=True)
    w = ctr.logistic_descent(data.where(F.col("split") == "train"), BUCKETS, grid, iters)
    val = data.where(F.col("split") == "validation")
    losses = [ctr.mean_log_loss(ctr.score(val, v, ["line_id", "label"])).first()["log_loss"] for v in w]
    best = min(range(len(grid)), key=lambda i: (np.nan_to_num(losses[i], nan=np.inf), i))
    return HashedGrid(data, w, losses, best)


def ctr_grid_search(spark, data_dir):
    g = hashed_grid(parsed_clicks(spark, data_dir).good)
    rows = [(s, r, float(g.losses[i]), i == g.best) for i, (s, r) in enumerate(GRID)]
    return spark.createDataFrame(rows, "step double, reg double, val_log_loss double, is_best boolean")


def _split_losses(g: HashedGrid, split: str) -> tuple[float, float]:
    part = g.data.where(F.col("split") == split)
    rate = _train_rate(g.data)
    model = ctr.mean_log_loss(ctr.score(part, g.weights[g.best], ["line_id", "label"])).first()["log_loss"]
    base = part.agg(F.avg(log_loss_term(F.lit(rate), F.col("label")))).first()[0]
    return model, base


def ctr_holdout_loss(spark, data_dir):
    g = hashed_grid(parsed_clicks(spark, data_dir).good)
    model, base = _split_losses(g, "test")
    return spark.createDataFrame([(model, base)], "model_loss double, baseline_loss double")


def click_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the best hashed model predicts the test lines when one of their
    features takes the value of the next line."""
    good = parsed_clicks(spark, data_dir).good
    g = hashed_grid(good)
    test = _split(good).where(F.col("split") == "test").select("line_id", "label", "fields")
    losses = ctr.importance(ctr.shifted_fields(test, "line_id"), g.weights[g.best], BUCKETS)
    return losses.withColumn("model_loss", F.lit(_split_losses(g, "test")[0]).cast("double"))


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select step and regularisation on validation, then report the hashed
    model and the click-rate baseline on validation and test. The parsed lines
    and the quarantine are written first, and the model reads them."""
    g = hashed_grid(write_clicks(spark, data_dir).good)
    rows = []
    for split in ("validation", "test"):
        model, base = _split_losses(g, split)
        rows += [("baseline", split, base), ("hashed", split, model)]
    return spark.createDataFrame(rows, "model string, split string, log_loss double")


def save_model(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write the weights of a hashed model, the intercept last, as a table."""
    spark.createDataFrame(pd.DataFrame({"idx": np.arange(len(weights)), "weight": weights})).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> np.ndarray:
    return spark.read.parquet(path).orderBy("idx").toPandas()["weight"].to_numpy()


def score_lines(good: DataFrame, weights: np.ndarray) -> DataFrame:
    """Click probability of parsed lines from their own values: ``(line_id, label, split, probability)``."""
    return ctr.score(ctr.hashed_features(_split(good), len(weights) - 1), weights, ["line_id", "label", "split"]).withColumnRenamed("p", "probability")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

CLICK_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '\r$', ''), '[\t,]') AS p FROM click_log
), good AS (
  SELECT line_id, p[1]::DOUBLE AS label, p[2:40] AS fields FROM parts WHERE len(p) = 40 AND p[1] IN ('0', '1')
), split AS (
  SELECT *, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || line_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM good)
), feats AS (
  SELECT line_id, label, split, (generate_subscripts(fields, 1) - 1)::INTEGER AS feature_id, unnest(fields) AS value
  FROM split
)
"""

INGEST_CLICK_LOG_SQL = CLICK_LINES_SQL + "SELECT line_id, label, feature_id, value FROM feats"
CLICK_SPLIT_SQL = CLICK_LINES_SQL + "SELECT line_id, label, split FROM split"
CLICK_RUNNING_RATE_SQL = CLICK_LINES_SQL + """
SELECT line_id, sum(label) OVER w::BIGINT AS clicks_so_far, count(*) OVER w::BIGINT AS lines_so_far,
       sum(label) OVER w / count(*) OVER w AS rate
FROM good WINDOW w AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
CTR_CARDINALITY_SQL = CLICK_LINES_SQL + """
SELECT feature_id, count(DISTINCT value)::BIGINT AS n_values FROM feats GROUP BY 1"""
CTR_FREQUENCY_BUCKETS_SQL = CLICK_LINES_SQL + """
, c AS (SELECT feature_id, value, count(*) AS c FROM feats WHERE split = 'train' GROUP BY 1, 2)
SELECT (CASE WHEN c <= 1 THEN 1 WHEN c <= 2 THEN 2 WHEN c <= 4 THEN 4 WHEN c <= 8 THEN 8 WHEN c <= 16 THEN 16
             WHEN c <= 32 THEN 32 WHEN c <= 64 THEN 64 WHEN c <= 128 THEN 128 WHEN c <= 256 THEN 256
             WHEN c <= 512 THEN 512 ELSE 1024 END)::INTEGER AS bucket, count(*)::BIGINT AS n_features
FROM c WHERE c <= 1024 GROUP BY 1"""
CTR_HASH_FEATURES_SQL = CLICK_LINES_SQL + """
, keys AS (SELECT DISTINCT line_id, label, value || feature_id::VARCHAR AS k FROM feats)
SELECT line_id, label, (('0x' || md5(k))::UHUGEINT % 32768)::INTEGER AS bucket, count(*)::DOUBLE AS n
FROM keys GROUP BY 1, 2, 3"""
CTR_SPARSITY_SQL = CLICK_LINES_SQL + """
, keys AS (SELECT DISTINCT line_id, value || feature_id::VARCHAR AS k FROM feats WHERE split = 'train')
, per AS (SELECT line_id, count(DISTINCT ('0x' || md5(k))::UHUGEINT % 32768) AS b FROM keys GROUP BY 1)
SELECT avg(b / 32768.0) AS density FROM per"""
CTR_BASELINE_LOSS_SQL = CLICK_LINES_SQL + """
, r AS (SELECT avg(label) AS rate FROM split WHERE split = 'train')
SELECT split, any_value(rate) AS rate,
       avg(-(label * ln(CASE WHEN rate = 0 THEN 1e-11 WHEN rate = 1 THEN 1 - 1e-11 ELSE rate END)
             + (1 - label) * ln(1 - CASE WHEN rate = 0 THEN 1e-11 WHEN rate = 1 THEN 1 - 1e-11 ELSE rate END))) AS log_loss
FROM split, r GROUP BY split"""
CTR_ONEHOT_ENCODE_SQL = CLICK_LINES_SQL + """
, dict AS (SELECT feature_id, value, (row_number() OVER (ORDER BY feature_id, value) - 1)::INTEGER AS idx
           FROM (SELECT DISTINCT feature_id, value FROM feats WHERE split = 'train'))
SELECT s.line_id, s.label, s.split, count(d.idx)::INTEGER AS n_features,
       coalesce(list_sort(list(d.idx) FILTER (WHERE d.idx IS NOT NULL)), []::INTEGER[]) AS indices
FROM split s LEFT JOIN feats f USING (line_id) LEFT JOIN dict d ON d.feature_id = f.feature_id AND d.value = f.value
GROUP BY s.line_id, s.label, s.split"""
CTR_ONEHOT_DICTIONARY_SQL = CLICK_LINES_SQL + """
SELECT feature_id, value, (row_number() OVER (ORDER BY feature_id, value) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT feature_id, value FROM feats WHERE split = 'train')"""
