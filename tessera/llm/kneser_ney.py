"""Quality by perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each word from the one before it. Counts over trusted text
are kept in tables that grow with it; joins between the tables of neighbouring
orders give every n-gram its interpolated probability. The log probability of a
text is a sum of weights of its n-grams. Those of the commonest ones are added up
where the text is read. The others that the model may know, by a Bloom filter, are
counted per document and joined with the rest of the table. A document is rejected when its perplexity is
above a quantile of trusted documents of its language that the model has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import discard, keys_beside, saved
from tessera.session import ship_package
from tessera.sources.tables import read_table

ORDER = 2
#: Longer n-grams than single words are kept if trusted text has them so often.
MIN_COUNT = 2
#: Weights that every task gets, and the largest Bloom filter of all others, in bits.
COMMON, FILTER_BITS = 500_000, 1 << 30
#: The model of all trusted text, for languages with too little of their own.
POOLED = ""
#: Trusted documents per language from which it gets its own model and threshold.
MIN_TRUSTED = 30
#: The threshold is this quantile of the perplexities of held-out trusted documents.
QUANTILE = 0.99
#: One in so many trusted documents is held out.
HELD_OUT = 5
#: Shorter texts have no stable perplexity and are kept.
MIN_WORDS = 6
#: Texts below this length vary more and have thresholds of their own.
SHORT_WORDS = 64
#: N-grams that a Python worker hands over at a time.
BATCH_GRAMS = 500_000
#: Bytes of text that are split into words at a time; a longer text goes alone.
TEXT_BYTES = 1 << 20

#: Characters of scripts that don't put spaces between words stand alone.
_ALONE = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_ALONE}]|[^\W{_ALONE}]+|\n+|[^\w\s]+")
_START, _END = np.uint64(1), np.uint64(2)


def text_words(text: str | None) -> list[str]:
    """Words, runs of signs and line breaks."""
    return _WORD.findall(text or "")


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit id of a context followed by a word."""
    x = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The same for the ids of an n-gram and of the word after it; see ``_with_grams``."""
    return ((context << np.uint64(1)) | (context >> np.uint64(63))) ^ word


def text_grams(texts: list[str | None], models: list[str]) -> Iterator[np.ndarray]:
    """For each text the ids of its n-grams under its model: row k has the k-grams
    that end at the start sign, at each word and at the end sign. Row 0 is the
    empty context."""
    found = [text_words(t) for t in texts]
    flat = np.array([*chain.from_iterable(found), *models], dtype=object)
    hashes = pd.util.hash_array(flat)
    seeds, at = hashes[len(hashes) - len(models) :], 0
    for words, seed in zip(found, seeds):
        padded = np.concatenate((np.full(ORDER, _START), hashes[at : at + len(words)], [_END])).astype(np.uint64)
        at += len(words)
        rows = [np.full(len(padded), seed, np.uint64)]
        rows.append(_mixed(rows[0], padded))
        for _ in range(ORDER - 1):
            rows.append(_joined(np.concatenate((rows[0][:1], rows[-1][:-1])), rows[1]))
        yield np.stack(rows)[:, ORDER - 1 :].view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def _levels(order: int) -> list[str]:
    """Columns that name an n-gram, its context and those of its shorter endings."""
    return [f"{kind}{k}" for k in range(order, 0, -1) for kind in ("gram", "context")]


#: The columns that the others follow from. Only these are shuffled and stored.
_STORED = [c for c in _levels(ORDER) if c.startswith("context") or c == "gram1"]


def _with_grams(counts: DataFrame) -> DataFrame:
    """Add the n-grams of two words and more to counts of their contexts and last words."""
    turned = lambda c: F.shiftleft(c, 1).bitwiseOR(F.shiftrightunsigned(c, 63))
    return counts.withColumns({f"gram{k}": turned(f"context{k}").bitwiseXOR(F.col("gram1")) for k in range(2, ORDER + 1)})


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stored = [_levels(ORDER).index(c) for c in _STORED]

    def counted(model: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        table = np.concatenate(parts, axis=1)
        _, first, n = np.unique(table[0], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([model] * len(n), pa.string()), *map(pa.array, table[stored][:, first]), pa.array(n)], ["model", *_STORED, "n"])

    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in _parts(batches):
        models = batch.column("model").to_pylist()
        for model, grams in zip(models, text_grams(batch.column("text").to_pylist(), models)):
            waiting.setdefault(model, []).append(np.stack([row for k in range(ORDER, 0, -1) for row in (grams[k, 1:], grams[k - 1, :-1])]))
            sizes[model] = sizes.get(model, 0) + grams.shape[1]
            if sizes[model] >= BATCH_GRAMS:
                yield counted(model, waiting.pop(model))
                sizes[model] = 0
    for model, parts in waiting.items():
        yield counted(model, parts)


class Weights:
    """The commonest n-grams' weights, and which other n-grams have one."""

    def __init__(self, weights: DataFrame):
        rows = weights.count()
        common = weights.orderBy(F.desc("n"), "gram").limit(COMMON).select("gram", "weight").toArrow().sort_by("gram")
        self.grams, self.values = (common.column(c).to_numpy() for c in ("gram", "weight"))
        self.bits = min(FILTER_BITS, 1 << max(10, (16 * max(rows - COMMON, 0)).bit_length()))
        self.filter = np.zeros(self.bits >> 6, np.int64)
        if rows > COMMON:
            places = F.explode(F.array(*(F.shiftrightunsigned("gram", s).bitwiseAND(F.lit(self.bits - 1)) for s in (0, 32))))
            words = weights.select(places.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
            set_bits = words.agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits")).toArrow()
            self.filter[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()

    def split(self, grams: np.ndarray, n: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum of the common n-grams' weights, and which others may have one."""
        if not len(self.grams):
            return 0.0, np.zeros(len(grams), bool)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        common = self.grams[at] == grams
        maybe = ~common
        for shift in (0, 32):
            place = (grams.view(np.uint64) >> np.uint64(shift)).view(np.int64) & (self.bits - 1)
            maybe &= (self.filter[place >> 6] >> (place & 63)) & 1 == 1
        return float(self.values[at[common]] @ n[common]), maybe


def _document_grams(texts: DataFrame, weights: Weights) -> DataFrame:
    """For each text one row with ``log_p``, what its common n-grams add, and its ``words``,
    and one with ``n`` for each other n-gram that may have a weight."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts, models = batch.column("text").to_pylist(), batch.column("model").to_pylist()
            rows = []
            for doc, found in zip(batch.column("doc").to_pylist(), text_grams(texts, models)):
                ids, n = np.unique(np.concatenate((found[0, 1:], found[1:].ravel())), return_counts=True)
                log_p, maybe = shared.value.split(ids, n)
                # The row of the text itself gets an id of its own, so that such rows spread.
                first = np.array([doc]), np.zeros(1, np.int64), np.array([log_p]), np.array([found.shape[1] - 1])
                more = ids[maybe], n[maybe], np.zeros(maybe.sum()), np.zeros(maybe.sum(), np.int64)
                rows.append((np.full(1 + maybe.sum(), doc), *(np.concatenate(x) for x in zip(first, more))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["doc", "gram", "n", "log_p", "words"])

    return texts.select("doc", "text", "model").mapInArrow(count, "doc long, gram long, n long, log_p double, words long")


def estimate(counts: DataFrame) -> DataFrame:
    """Weights of n-grams under interpolated modified Kneser-Ney smoothing.

    ``counts`` has ``model``, the columns of ``_levels`` and ``n``. Returns ``gram``,
    ``likelier``, ``left`` and ``n``, how common it is. A text's log probability is the sum of both
    over all its n-grams: each order adds what the context leaves to the lower order and, for
    an n-gram that was kept, how much likelier it is than that alone. Lower orders
    count the distinct words before an n-gram in place of its occurrences.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(saved(levels[-1].groupBy("model", *_levels(order)).agg(F.count(F.lit(1)).alias("n"))))
    lower, out, used = None, None, []
    for order, level in enumerate(reversed(levels), 1):
        gram, context = f"gram{order}", f"context{order}"
        times = [F.greatest(F.sum((F.col("n") == i).cast("double")), F.lit(0.5)).alias(f"t{i}") for i in (1, 2, 3, 4)]
        y = F.col("t1") / (F.col("t1") + 2 * F.col("t2"))
        cut = [F.greatest(F.lit(0.05), F.least(i - (i + 1) * y * F.col(f"t{i + 1}") / F.col(f"t{i}"), F.lit(0.95 * i))).alias(f"d{i}") for i in (1, 2, 3)]
        # One row a language. All words that were never seen count as one more.
        discounts = saved(level.groupBy("model").agg(*times, (1 / (F.count(F.lit(1)) + 1)).alias("even")).select("model", "even", *cut))
        d = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        own = level.join(discounts, "model").withColumn("d", d)
        # A context leaves to the lower order what it doesn't give to the n-grams kept.
        kept = F.col("n") >= (MIN_COUNT if order > 1 else 1)
        given = F.sum(F.when(kept, F.col("n") - F.col("d")).otherwise(0.0))
        left = saved(own.groupBy(context).agg(F.sum("n").alias("total"), (1 - given / F.sum("n")).alias("backoff"), F.first("even").alias("even")))
        own = own.where(kept).drop("even").join(left, context)
        if lower is None:
            own = own.withColumn("shorter", F.col("even"))
        else:
            own = own.join(lower.select(F.col("gram").alias(f"gram{order - 1}"), F.col("p").alias("shorter")), f"gram{order - 1}")
        rest = F.col("backoff") * F.col("shorter")
        lower = saved(own.select(F.col(gram).alias("gram"), ((F.col("n") - F.col("d")) / F.col("total") + rest).alias("p"), rest.alias("rest"), "n"))
        base = F.col("backoff") * F.col("even") if order == 1 else F.col("backoff")
        for part in (lower.select("gram", F.log(F.col("p") / F.col("rest")).alias("likelier"), F.lit(0.0).alias("left"), "n"), left.select(F.col(context).alias("gram"), F.lit(0.0).alias("likelier"), F.log(base).alias("left"), F.col("total").alias("n"))):
            out = part if out is None else out.unionByName(part)
        used += [discounts, left, lower]
    weights = saved(out.groupBy("gram").agg(F.sum("likelier").alias("likelier"), F.sum("left").alias("left"), F.max("n").alias("n")))
    discard(*levels[1:], *used)
    return weights


def _held_out(key: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("held out")), F.lit(HELD_OUT)) == 0


def _thresholds(usual: DataFrame, by: list[str], name: str) -> DataFrame:
    """The quantile of the perplexities. Too few documents to hold it in their
    midst give that of a log-normal distribution with their median and the
    spread above it; near copies of what was learned lie far below."""
    logs, n = F.log("perplexity"), F.count(F.lit(1))
    middle = saved(usual.groupBy(*by).agg(F.percentile_approx(logs, 0.5, 10_000).alias("middle")))
    above = F.greatest(logs - F.col("middle"), F.lit(0.0))
    fitted = F.exp(F.first("middle") + NormalDist().inv_cdf(QUANTILE) * F.sqrt(2 * F.avg(above * above) * (1 + 1 / n)))
    limit = F.when(n * (1 - QUANTILE) >= 1, F.percentile_approx("perplexity", QUANTILE, 10_000)).otherwise(fitted)
    return keys_beside(usual.join(middle, by).groupBy(*by).agg(limit.alias(name)))


def score(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Perplexity of every document and whether it is kept.

    ``trusted`` lists keys of trusted documents. Returns ``key``, ``lang``,
    ``n_words``, ``perplexity``, ``threshold``, ``kept`` and ``text_hash``, one
    row for each input row.

    Null or very short texts have no perplexity and are kept, as is everything
    where nothing is trusted. Documents with a null or rare language use the
    model of all trusted text. Repeated entries of ``trusted`` change nothing;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ids = keys_beside(trusted.select(F.col(key).alias("key")).where("key is not null").distinct())
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(lang), F.lit(POOLED)).alias("lang"), F.col(text).alias("text"))
    known = texts.join(ids, "key", "left_semi").groupBy("lang").count().where((F.col("count") >= MIN_TRUSTED) & (F.col("lang") != POOLED))
    known = keys_beside(known.select("lang", F.col("lang").alias("own")))
    texts = texts.join(known, "lang", "left").withColumn("model", F.coalesce("own", F.lit(POOLED))).drop("own")
    learned = texts.join(ids, "key", "left_semi").where(F.col("model") != POOLED)
    asked = texts.withColumn("asked", F.lit(True))
    if not texts.where(F.col("model") == POOLED).select("model").isEmpty():
        every = texts.join(ids, "key", "left_semi").withColumn("model", F.lit(POOLED))
        extra = learned.where(_held_out("key")).withColumn("model", F.lit(POOLED)).withColumn("asked", F.lit(False))
        learned, asked = learned.unionByName(every), asked.unionByName(extra)

    per_task = learned.where(~_held_out("key")).select("text", "model").mapInArrow(_count_batches, ", ".join(["model string", *(f"{c} long" for c in _STORED), "n long"]))
    counts = saved(per_task.groupBy("model", *_STORED).agg(F.sum("n").alias("n")))
    weights = estimate(_with_grams(counts))
    discard(counts)

    asked = asked.withColumn("text_hash", F.xxhash64(F.col("text").isNull(), "text")).withColumn("doc", F.xxhash64("key", "text_hash", "model"))
    weights = weights.select("gram", (F.col("likelier") + F.col("left")).alias("weight"), "n")
    added = F.col("log_p") + F.when(F.col("n") > 0, F.col("n") * F.col("weight")).otherwise(0.0)
    # Rows that were repeated whole add to the same sums.
    sums = _document_grams(asked, Weights(weights)).join(weights.drop("n"), "gram", "left").groupBy("doc").agg(F.sum(F.coalesce(added, "log_p")).alias("log_p"), F.sum("words").alias("all_words"))
    rows = asked.drop("text")
    sums = sums.join(rows.groupBy("doc").agg(F.count(F.lit(1)).alias("copies")), "doc")
    long_enough = F.col("n_words") >= MIN_WORDS
    scored = saved(
        rows.join(sums, "doc")
        .withColumn("n_words", (F.col("all_words") / F.col("copies")).cast("long") - 1)
        .withColumn("perplexity", F.when(long_enough, F.exp(-F.col("log_p") / F.col("all_words"))))
        .withColumn("short", F.col("n_words") < SHORT_WORDS)
        .drop("doc", "log_p", "all_words", "copies")
    )
    usual = scored.join(ids, "key", "left_semi").where(_held_out("key") & F.col("perplexity").isNotNull())
    limits = _thresholds(usual, ["model", "short"], "threshold")
    return scored.where("asked").join(limits, ["model", "short"], "left").join(_thresholds(usual, ["model"], "any_length"), "model", "left").withColumn("threshold", F.coalesce("threshold", "any_length")).select(
        F.col("key").alias(key),
        F.when(F.col("lang") != POOLED, F.col("lang")).alias("lang"),
        "n_words",
        "perplexity",
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
        "text_hash",
    )


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity verdict on every document, learned from the labelled good ones."""
    return score(read_table(spark, data_dir, "documents"), trusted_ids(read_table(spark, data_dir, "labels"))).drop("text_hash")
