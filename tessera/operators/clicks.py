"""Categorical feature encodings and logistic regression by full-batch descent.

Encoded examples are one row per line with parallel arrays ``idx`` (feature
indices) and ``val`` (their values), i.e. a sparse vector per row.

Descent packs the training rows once into sparse NumPy blocks that stay with
the executors. Each step broadcasts the weights of all candidate models (their
size is checked), computes all gradients in one pass over the blocks and adds
them up in a tree, so that only a few model-sized arrays reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import md5_mod
from tessera.functions.numeric import clamp, log_loss_term, sigmoid
from tessera.operators.relational import ordered_prefix
from tessera.session import default_parallelism, ship_package

# Largest weight matrix (candidates x features) shipped to every task.
MAX_BROADCAST_WEIGHTS = 64_000_000
# Training lines of one sparse block.
BLOCK_ROWS = 20_000
# Members of a group that are summed in one run.
RUN_MEMBERS = 64
# Lines below which a further task is not worth its start.
TASK_ROWS = 5_000
# A dictionary with at most this many entries is joined by broadcast.
MAX_BROADCAST_DICTIONARY = 2_000_000
# Salt values used to spread each dictionary key when the dictionary is large.
LOOKUP_SALTS = 32


def onehot_dictionary(pairs: DataFrame) -> DataFrame:
    """Dense indices 0..m-1 for the distinct ``(feature_id, value)`` pairs."""
    distinct = pairs.select("feature_id", "value").distinct()
    return ordered_prefix(distinct, ["feature_id", "value"], index_col="idx").select(
        "feature_id", "value", F.col("idx").cast("int")
    )


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], table_size: int, salt_key: str) -> DataFrame:
    """Left join of ``rows`` to a keyed ``table`` of known size.

    A small table is broadcast. A large one is joined with every key spread
    over ``LOOKUP_SALTS`` salt values (the table copied once per salt), so a
    key held by a large share of the rows does not load a single task.
    """
    if table_size <= MAX_BROADCAST_DICTIONARY:
        return rows.join(F.broadcast(table), keys, "left")
    salted_rows = rows.withColumn("__salt", F.pmod(F.xxhash64(salt_key), F.lit(LOOKUP_SALTS)).cast("int"))
    salted_table = table.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1))))
    return salted_rows.join(salted_table, keys + ["__salt"], "left").drop("__salt")


def onehot_encode(
    features: DataFrame, dictionary: DataFrame, dictionary_size: int, line_cols: Sequence[str], strict: bool = False
) -> DataFrame:
    """One row per line: ``(*line_cols, n_features, indices)`` with the sorted
    indices of the line's pairs found in the dictionary; unseen pairs are
    dropped and lines without any known pair keep an empty list. With
    ``strict`` an unseen pair fails the job instead."""
    idx = F.col("idx")
    if strict:
        failing = F.raise_error(F.concat(F.lit("unseen feature value for feature "), F.col("feature_id").cast("string")))
        idx = F.coalesce(idx, failing.cast("int"))
    found = lookup(features, dictionary, ["feature_id", "value"], dictionary_size, "line_id")
    indices = F.sort_array(F.collect_list(idx)).alias("indices")  # leaves out nulls
    return found.groupBy(*line_cols).agg(indices).select(*line_cols, F.size("indices").alias("n_features"), "indices")


def frequency_buckets(train_pairs: DataFrame, largest: int = 1024) -> DataFrame:
    """Pairs grouped by the least power of two >= the number of training lines
    holding them; pairs held by more than ``largest`` lines are dropped."""
    counts = train_pairs.groupBy("feature_id", "value").agg(F.count(F.lit(1)).alias("c"))
    bucket = None
    p = 1
    while p <= largest:
        bucket = F.when(F.col("c") <= p, F.lit(p)) if bucket is None else bucket.when(F.col("c") <= p, F.lit(p))
        p *= 2
    return (
        counts.select(bucket.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_features"))
    )


def hashed_features(wide: DataFrame, buckets: int = 2**15) -> DataFrame:
    """Per line: distinct keys value||feature_id hashed by MD5 into ``buckets``.

    Adds ``idx`` (distinct buckets, ascending) and ``val`` (distinct keys per
    bucket). Everything happens inside the row, so no shuffle is needed.
    """
    keys = F.array_distinct(
        F.transform("fields", lambda v, i: F.concat(v, i.cast("string")))
    )
    hashed = F.array_sort(F.transform(keys, lambda k: md5_mod(k, buckets)))
    staged = wide.withColumn("__h", hashed).withColumn("__r", F.reverse("__h"))
    distinct = F.array_distinct("__h")
    # In the sorted array a bucket's count is the distance between its first
    # and last positions, found from the front and from the back. Few lines
    # have two keys in one bucket; the others need no search.
    n = F.size("__h")
    counts = F.transform(
        distinct, lambda b: (n - F.array_position("__r", b) + 1 - F.array_position("__h", b) + 1).cast("double")
    )
    ones = F.array_repeat(F.lit(1.0), n)
    return staged.withColumn("idx", distinct).withColumn("val", F.when(F.size("idx") == n, ones).otherwise(counts)).drop("__h", "__r")


def _check_weights(k: int, d: int) -> None:
    if k * (d + 1) > MAX_BROADCAST_WEIGHTS:
        raise ValueError(f"{k} x {d + 1} weights exceed the broadcast bound {MAX_BROADCAST_WEIGHTS}")


def _csr(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lens = pdf["idx"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(pdf)), lens)
    flat_idx = np.concatenate(pdf["idx"].to_numpy()).astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    flat_val = np.concatenate(pdf["val"].to_numpy()).astype(np.float64) if len(rows) else np.zeros(0)
    return rows, flat_idx, flat_val, pdf["label"].to_numpy(dtype=np.float64)


def margins(weights: np.ndarray, rows, flat_idx, flat_val, m: int) -> np.ndarray:
    """K x m margins: intercept (last column) plus the weighted feature sum."""
    k, d1 = weights.shape
    out = np.empty((k, m))
    for c in range(k):
        out[c] = np.bincount(rows, weights=weights[c, flat_idx] * flat_val, minlength=m) + weights[c, d1 - 1]
    return out


def logistic_descent(
    train: DataFrame,
    d: int,
    params: Sequence[tuple[float, float]],
    iters: int,
) -> np.ndarray:
    """Full-batch logistic regression for every ``(step, reg)`` candidate at once.

    ``train`` has ``label``, ``idx`` and ``val``. Weights start at 0 and the
    intercept at 1; each step ``v <- v (1 - eta reg) - eta g / n`` with
    ``eta = step / sqrt(t)``, the intercept penalised too. Returns a
    K x (d + 1) matrix, intercepts in the last column.
    """
    spark = train.sparkSession
    ship_package(spark)
    k = len(params)
    if k * (d + 1) > MAX_BROADCAST_WEIGHTS:
        return descend_by_join(train, d, params, iters)
    w = np.zeros((k, d + 1))
    w[:, d] = 1.0
    steps, regs = (np.array(p, np.float64)[:, None] for p in zip(*params))
    blocks = _sparse_blocks(train)
    try:
        n = blocks.map(lambda b: len(b.label)).sum()
        for t in range(1, iters + 1):
            bc = spark.sparkContext.broadcast(np.ascontiguousarray(w.T))
            g = blocks.treeAggregate(None, lambda acc, block, bc=bc: _sum(acc, _gradient(bc.value, block)), _sum)
            bc.destroy()
            eta = steps / np.sqrt(t)
            with np.errstate(all="ignore"):
                w = w * (1.0 - eta * regs) - (0.0 if g is None else eta * g.T / n)
    finally:
        blocks.unpersist()
    return w


def _sparse_blocks(train: DataFrame):
    """The rows as an RDD of :class:`_Block`, kept for many passes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                idx, val = part.column("idx"), part.column("val")
                lengths = idx.value_lengths().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(len(part), dtype=np.int32), lengths)
                arrays = rows, idx.flatten().to_numpy().astype(np.int32), val.flatten().to_numpy(), part.column("label").to_numpy().astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], ["rows", "idx", "val", "label"])

    def unpack(row) -> _Block:
        return _Block(*(np.frombuffer(x, t) for x, t in zip(row, (np.int32, np.int32, np.float64, np.float64))))

    rows = train.select("label", "idx", "val")
    tasks = min(default_parallelism(train.sparkSession), math.ceil(rows.count() / TASK_ROWS))
    packed = rows.repartition(max(tasks, 1)).mapInArrow(pack, "rows binary, idx binary, val binary, label binary")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _sum(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    if a is None or b is None:
        return b if a is None else a
    return a + b


class _Sums:
    """Adds up rows of a table, those of ``member`` for each ``group``, all columns at once.

    Groups are cut into runs of at most ``RUN_MEMBERS``, ordered by falling size. First the
    first member of every run is added, then the second of those that have one, and so on."""

    def __init__(self, group: np.ndarray, member: np.ndarray):
        size = np.bincount(group)
        runs = -(-size // RUN_MEMBERS)
        of_run = np.repeat(np.arange(len(size)), runs)
        place = np.arange(len(of_run)) - np.repeat(np.cumsum(runs) - runs, runs)
        length = np.minimum(size[of_run] - place * RUN_MEMBERS, RUN_MEMBERS)
        start = np.cumsum(length) - length
        order = np.argsort(-length, kind="stable")
        self.groups, start, length = of_run[order].astype(np.int32), start[order], length[order]
        member = member[np.argsort(group, kind="stable")].astype(np.min_scalar_type(int(member.max(initial=0))))
        self.turns = [member[start[: np.count_nonzero(length > i)] + i] for i in range(length.max(initial=0))]

    def add(self, table: np.ndarray, out: np.ndarray) -> None:
        sums = np.zeros((len(self.groups), table.shape[1]))
        for members in self.turns:
            sums[: len(members)] += table.take(members, axis=0)
        for c in range(table.shape[1]):
            out[:, c] += np.bincount(self.groups, weights=sums[:, c], minlength=len(out))


class _Block:
    """Encoded lines, laid out for gradients. Nearly all values are 1 and need no product."""

    def __init__(self, rows: np.ndarray, idx: np.ndarray, val: np.ndarray, label: np.ndarray):
        one = val == 1
        self.by_line, self.by_feature = _Sums(rows[one], idx[one]), _Sums(idx[one], rows[one])
        self.others = rows[~one], idx[~one], val[~one]
        self.label = label


def _gradient(weights: np.ndarray, block: _Block) -> np.ndarray:
    """Summed logistic gradient over one block of lines. Each candidate has a column, with the intercept last."""
    rows, idx, val = block.others
    m = np.tile(weights[-1], (len(block.label), 1))
    g = np.zeros_like(weights)
    block.by_line.add(weights, m)
    for c in range(weights.shape[1]):
        m[:, c] += np.bincount(rows, weights=weights[idx, c] * val, minlength=len(m))
    with np.errstate(over="ignore"):
        r = 1.0 / (1.0 + np.exp(-m)) - block.label[:, None]
    block.by_feature.add(r, g)
    for c in range(weights.shape[1]):
        g[:, c] += np.bincount(idx, weights=r[rows, c] * val, minlength=len(g))
    g[-1] = r.sum(axis=0)
    return g


def descend_by_join(train: DataFrame, d: int, params: Sequence[tuple[float, float]], iters: int) -> np.ndarray | DataFrame:
    """Logistic descent for weight vectors too large to broadcast.

    The weights stay a table ``(c, idx, w)`` (intercept at ``idx = d``); each
    step joins the feature rows to it, sums margins per line, joins the
    residuals back and sums gradients per index, all as shuffled joins and
    aggregates. The new weight table is checkpointed every step, so lineage
    does not grow. Returns the final table of weights.
    """
    spark = train.sparkSession
    k = len(params)
    lines = train.select("label", "idx", "val").withColumn("line", F.monotonically_increasing_id())
    lines = lines.checkpoint(eager=True)
    n = lines.count()
    feats = lines.select("line", F.explode(F.arrays_zip("idx", "val")).alias("z")).select(
        "line", F.col("z.idx").alias("idx"), F.col("z.val").alias("val")
    ).checkpoint(eager=True)
    cands = spark.createDataFrame(
        [(c, float(st), float(rg)) for c, (st, rg) in enumerate(params)], "c int, step double, reg double"
    )
    idxs = spark.range(d + 1).select(F.col("id").cast("int").alias("idx"))
    # Weights start at 0, intercepts at 1; ``cands`` has one row per candidate.
    w = idxs.crossJoin(F.broadcast(cands.select("c"))).select(
        "c", "idx", F.when(F.col("idx") == d, 1.0).otherwise(0.0).alias("w")
    ).checkpoint(eager=True)
    labels = lines.select("line", "label")
    for t in range(1, iters + 1):
        feature_w = w.where(F.col("idx") < d)
        intercept = w.where(F.col("idx") == d).select("c", F.col("w").alias("b"))
        sums = feats.join(feature_w, "idx").groupBy("c", "line").agg(F.sum(F.col("w") * F.col("val")).alias("s"))
        margin = (
            labels.crossJoin(F.broadcast(intercept))
            .join(sums, ["c", "line"], "left")
            .select("c", "line", "label", (F.col("b") + F.coalesce("s", F.lit(0.0))).alias("m"))
        )
        resid = margin.select("c", "line", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("m"))) - F.col("label")).alias("r"))
        grad = feats.join(resid, "line").groupBy("c", "idx").agg(F.sum(F.col("r") * F.col("val")).alias("g"))
        grad = grad.unionByName(resid.groupBy("c").agg(F.sum("r").alias("g")).select("c", F.lit(d).alias("idx"), "g"))
        eta = F.col("step") / F.lit(float(np.sqrt(t)))
        w = (
            w.join(grad, ["c", "idx"], "left")
            .join(F.broadcast(cands), "c")
            .select(
                "c",
                "idx",
                (F.col("w") * (F.lit(1.0) - eta * F.col("reg")) - eta * F.coalesce("g", F.lit(0.0)) / F.lit(float(max(n, 1)))).alias("w"),
            )
            .checkpoint(eager=True)
        )
    return w


def weights_matrix(w: DataFrame | np.ndarray, k: int, d: int) -> np.ndarray:
    """A weight table ``(c, idx, w)`` as a K x (d + 1) array (small tables only)."""
    if isinstance(w, np.ndarray):
        return w
    out = np.zeros((k, d + 1))
    for row in w.collect():
        out[row["c"], row["idx"]] = row["w"]
    return out


def score(encoded: DataFrame, weights: np.ndarray | DataFrame, keep: Sequence[str], clip: float = 20.0) -> DataFrame:
    """Add ``p``, the sigmoid of the margin clamped to [-clip, clip], for one
    weight vector (intercept last). A vector is broadcast after a size check;
    a weight table ``(idx, w)`` too large for that is joined instead."""
    if isinstance(weights, DataFrame):
        return _score_by_join(encoded, weights, keep, clip)
    spark = encoded.sparkSession
    ship_package(spark)
    w = np.asarray(weights, dtype=np.float64).reshape(1, -1)
    _check_weights(1, w.shape[1] - 1)
    bc = spark.sparkContext.broadcast(w)
    fields = [f for f in encoded.select(*keep).schema.fields]
    schema = T.StructType(fields + [T.StructField("__margin", T.DoubleType())])

    def run(batches):
        wt = bc.value
        for pdf in batches:
            rows, fi, fv, _ = _csr(pdf)
            out = pdf[list(keep)].copy()
            out["__margin"] = margins(wt, rows, fi, fv, len(pdf))[0] if len(pdf) else np.zeros(0)
            yield out

    cols = list(dict.fromkeys(list(keep) + ["label", "idx", "val"]))
    scored = encoded.select(*cols).mapInPandas(run, schema)
    return scored.withColumn("p", sigmoid(clamp(F.col("__margin"), -clip, clip))).drop("__margin")


def _score_by_join(encoded: DataFrame, weights: DataFrame, keep: Sequence[str], clip: float) -> DataFrame:
    d = weights.agg(F.max("idx")).first()[0]
    # Row ids are saved with the rows: recomputed ids over shuffled input would
    # not line up between the two branches of the join.
    rows = (
        encoded.select(*dict.fromkeys(list(keep) + ["idx", "val"]))
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    feats = rows.select("__row", F.explode(F.arrays_zip("idx", "val")).alias("z")).select(
        "__row", F.col("z.idx").alias("idx"), F.col("z.val").alias("val")
    )
    sums = feats.join(weights.where(F.col("idx") < d), "idx").groupBy("__row").agg(F.sum(F.col("w") * F.col("val")).alias("s"))
    # The intercept is one row, attached as a broadcast scalar.
    b = weights.where(F.col("idx") == d).select(F.col("w").alias("__b"))
    margin = F.col("__b") + F.coalesce("s", F.lit(0.0))
    return (
        rows.join(sums, "__row", "left")
        .crossJoin(F.broadcast(b))
        .select(*keep, sigmoid(clamp(margin, -clip, clip)).alias("p"))
    )


def mean_log_loss(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    return scored.agg(F.avg(log_loss_term(F.col(p), F.col(label))).alias("log_loss"))


def shifted_fields(lines: DataFrame, order: str) -> DataFrame:
    """Add ``other``, the ``fields`` of the next line by ``order``; the last line gets those of the first."""
    numbered = ordered_prefix(lines, [order], index_col="__at")
    before = numbered.select(F.pmod(F.col("__at") - 1, F.lit(max(lines.count(), 1))).alias("__at"), F.col("fields").alias("other"))
    return numbered.join(before, "__at").drop("__at")


def importance(lines: DataFrame, weights: np.ndarray, buckets: int) -> DataFrame:
    """Log loss of a model over hashed features when one field at a time takes the value of
    another line: ``(feature_id, log_loss)``. ``lines`` come from :func:`shifted_fields`."""
    changed = F.transform("fields", lambda v, i: F.when(i == F.col("feature_id"), F.col("other")[i]).otherwise(v))
    each = lines.withColumn("feature_id", F.explode(F.sequence(F.lit(0), F.size("fields") - 1))).withColumn("fields", changed)
    scored = score(hashed_features(each, buckets), weights, ["feature_id", "label"])
    return scored.groupBy("feature_id").agg(F.avg(log_loss_term(F.col("p"), F.col("label"))).alias("log_loss"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """One point per row by falling ``p`` (ties by ``line_id``): ``rank``,
    ``fpr`` and ``tpr`` from running counts; null rates for a missing class."""
    staged = scored.select(
        (-F.col("p")).alias("__neg_p"),
        "line_id",
        F.col("label").alias("pos"),
        (F.lit(1.0) - F.col("label")).alias("neg"),
    )
    run = ordered_prefix(staged, ["__neg_p", "line_id"], index_col="idx", sum_cols=["pos", "neg"])
    totals = scored.agg(F.sum("label").alias("__P"), F.sum(F.lit(1.0) - F.col("label")).alias("__N"))
    return run.crossJoin(F.broadcast(totals)).select(
        (F.col("idx") + 1).cast("bigint").alias("rank"),
        F.try_divide(F.col("neg_running"), F.when(F.col("__N") > 0, F.col("__N"))).alias("fpr"),
        F.try_divide(F.col("pos_running"), F.when(F.col("__P") > 0, F.col("__P"))).alias("tpr"),
    )
