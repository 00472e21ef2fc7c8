"""Hard negatives for contrastive training, by exact integer similarity.

Candidates are dealt into shards of bounded size; every anchor visits each shard.
Tiles of anchors and candidates are multiplied by Strassen's recursion on 64-bit
integers, so scores and ties are exact. What a tile adds to an anchor goes into
heaps of a few entries, which merge across tiles and shards. The first pass
finds each anchor's positives; they set the windows of scores from which the
second pass takes negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import discard, saved
from tessera.session import default_parallelism, ship_package

#: Anchors and candidates of a tile.
ANCHORS, CANDIDATES = 512, 1024
#: Vector components that a task holds of its shard.
SHARD_VALUES = 8_000_000
#: Sides of matrices below this are multiplied directly.
LEAF = 32

#: Scores of an anchor's positives by their rank.
GOALS = "map<int, long>"

_EMPTY = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = [float(max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:  # sums of whole numbers this small are exact as floats
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices with seven products of their quarters.
    Odd sides are padded with zeros. Sums beyond 64 bits wrap around."""
    (m, n), p = a.shape, b.shape[1]
    if min(m, n, p) <= LEAF:
        return _direct(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, n % 2))), np.pad(b, ((0, n % 2), (0, p % 2)))
    i, k, j = (m + 1) // 2, (n + 1) // 2, (p + 1) // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    both = strassen(a11 + a22, b11 + b22)
    lower, upper = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    right, left = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + left - upper + strassen(a12 - a22, b21 + b22)
    out[:i, j:], out[i:, :j] = right + upper, lower + left
    out[i:, j:] = both + right - lower + strassen(a21 - a11, b11 + b12)
    return out[:m, :p]


class Heaps:
    """The ``k`` best entries of each row: higher scores first, ties by smaller id."""

    def __init__(self, rows: int, k: int):
        self.k, self.row = k, np.zeros(0, np.int64)
        self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(rows, _EMPTY)

    def add(self, rows: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Merge those of a tile's scores that fit into the heaps of ``rows``."""
        fits = fits & (scores >= self.least[rows][:, None])
        if scores.shape[1] > self.k:
            # Only a row's best entries of this tile, and ties with them, can stay.
            crowded = np.flatnonzero(fits.sum(axis=1) > self.k)
            held = np.where(fits[crowded], scores[crowded], _EMPTY)
            fits[crowded] &= scores[crowded] >= np.partition(held, -self.k, axis=1)[:, -self.k, None]
        r, c = np.nonzero(fits)
        row, score, number = (np.concatenate(x) for x in ((self.row, rows[r]), (self.score, scores[r, c]), (self.id, ids[c])))
        order = np.lexsort((number, ~score, row))
        row, score, number = row[order], score[order], number[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.k
        last = place == self.k - 1
        self.least[row[last]] = score[last]
        self.row, self.score, self.id = row[best], score[best], number[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _visit(candidates: DataFrame, anchors: DataFrame, shards: int, width: int, work: Callable, schema: str) -> DataFrame:
    """Let every anchor visit every shard of the candidates. ``work`` gets a tile of
    anchors and the shard, both as a table and a matrix."""
    rows = candidates.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("anchor"), "label", "id", "vector", F.lit(None).cast(GOALS).alias("goals"))
    guests = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("anchor"), "label", "id", "vector", "goals")
    dealt = rows.unionByName(guests).repartitionById(shards, "shard").sortWithinPartitions("anchor", "label", "id")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard = None
        for batch in batches:
            first = batch.column("anchor").to_numpy(zero_copy_only=False).argmax() if batch.column("anchor").true_count else len(batch)
            if first:
                held.append(batch.slice(0, first))
            for start in range(first, len(batch), ANCHORS):
                if not held:
                    return
                if shard is None:
                    table = pa.Table.from_batches(held).select(["label", "id", "vector"]).combine_chunks()
                    shard = table, _matrix(table.column("vector").combine_chunks(), width)
                tile = batch.slice(start, ANCHORS)
                yield from work(tile, _matrix(tile.column("vector"), width), *shard)

    return dealt.mapInArrow(tiles, schema)


def _numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table.column(name).to_numpy() if isinstance(table, pa.Table) else table.column(name).to_numpy(zero_copy_only=False)


def _positives(k: int) -> Callable:
    def work(tile: pa.RecordBatch, a: np.ndarray, shard: pa.Table, c: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows of both sides are in order of their label, so only equal labels meet."""
        labels, own, others, ids = _numbers(tile, "label"), _numbers(tile, "id"), _numbers(shard, "label"), _numbers(shard, "id")
        heaps = Heaps(len(a), k)
        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            start, end = np.searchsorted(others, [label, label + 1])
            for at in range(start, end, CANDIDATES):
                part = slice(at, min(at + CANDIDATES, end))
                heaps.add(rows, strassen(a[rows], c[part].T), own[rows][:, None] != ids[part], ids[part])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[heaps.row], heaps.id, heaps.score)], ["anchor_id", "found", "score"])

    return work


def _negatives(k: int, goals: int, low: int, high: int) -> Callable:
    def work(tile: pa.RecordBatch, a: np.ndarray, shard: pa.Table, c: np.ndarray) -> Iterator[pa.RecordBatch]:
        labels, own, others, ids = _numbers(tile, "label"), _numbers(tile, "id"), _numbers(shard, "label"), _numbers(shard, "id")
        wanted = [dict(x) for x in tile.column("goals").to_pylist()]
        heaps = [Heaps(len(a), k) for _ in range(goals)]
        rows = [np.array([i for i, w in enumerate(wanted) if g + 1 in w], np.int64) for g in range(goals)]
        aims = [np.array([wanted[i][g + 1] for i in rows[g]], np.int64)[:, None] for g in range(goals)]
        for at in range(0, len(c), CANDIDATES):
            part = slice(at, at + CANDIDATES)
            scores = strassen(a, c[part].T)
            differ = labels[:, None] != others[part]
            for heap, row, aim in zip(heaps, rows, aims):
                near = scores[row]
                heap.add(row, near, differ[row] & (100 * near >= low * aim) & (100 * near <= high * aim), ids[part])
        for g, heap in enumerate(heaps, 1):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[heap.row], np.full(len(heap.row), g, np.int32), heap.id, heap.score)], ["anchor_id", "goal", "found", "score"])

    return work


def _best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """Merge the shards' heaps."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def mine(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Negatives that are almost as similar to an anchor as one of its positives.

    ``anchors`` is the condition for rows whose negatives are wanted. Scores are inner
    products of the components' 256-fold, rounded down. An anchor's positives are the
    best other rows of its label. For each of them, the best rows of other labels with
    ``low`` to ``high`` percent of its score are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null key or label, without a vector or with a component that is null or not
    finite take no part. Rows that repeat a key and label count once. Ties go to the
    smaller key. A shorter vector is filled up with zeros. Other columns are
    ignored. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    fits = F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector)
    kept = vectors.where(fits).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = saved(kept.groupBy("id", "label").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    shards = max(default_parallelism(spark), ceil(size["n"] * width / SHARD_VALUES))

    asked = rows.where("asked").withColumn("goals", F.lit(None).cast(GOALS))
    near = _visit(rows, asked, shards, width, _positives(positives), "anchor_id long, found long, score long")
    best = saved(_best(near, ["anchor_id"], positives).select("anchor_id", F.col("rank").alias("goal"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))

    goals = best.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("goal", "positive_score"))).alias("goals"))
    hard = _visit(rows, asked.drop("goals").join(goals, "id"), shards, width, _negatives(negatives, positives, low, high), "anchor_id long, goal int, found long, score long")
    hard = saved(_best(hard, ["anchor_id", "goal"], negatives))
    discard(rows)
    return hard.join(best, ["anchor_id", "goal"]).select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
