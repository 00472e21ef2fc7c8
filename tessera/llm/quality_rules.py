"""Quality rules by divergence from a language's usual text.

Every document is counted once: its words, symbols and repetitions, how its
characters fall into a few classes, and how often it uses the commonest
function words of its language. The mean histograms of each language over all
documents that pass the base rules are the references. A document whose
histogram lies too far from them, by Jensen-Shannon distance, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package, work_root
from tessera.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest Jensen-Shannon distance (0 to 1) from the reference histograms.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28
#: Histograms of shorter texts say too little; they are not compared.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 100

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"

#: The commonest function words by language code.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "en": "the of and to in a is that for it was on are as with his they at be this have from or by one had not but what all".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont la avec ou son".split(),
}
N_COMMON = 30

#: Character classes: lower case, capitals, digits, white space, punctuation, symbols, other letters.
CLASSES = 7


def _class_table() -> np.ndarray:
    table = np.full(256, 5, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = 0
    table[ord("A") : ord("Z") + 1] = 1
    table[ord("0") : ord("9") + 1] = 2
    table[[ord(c) for c in WHITE]] = 3
    table[[ord(c) for c in ".,;:!?'\"()-"]] = 4
    table[0x80:0xC0] = 7  # later bytes of a character
    table[0xC0:] = 6
    return table


_CLASS_OF = _class_table()


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a three-word window found more than once."""
    if len(ids) < 4:
        return 0
    base = int(ids.max()) + 1
    pairs = np.unique(ids[:-1] * base + ids[1:], return_inverse=True)[1].astype(np.int64)
    _, window, count = np.unique(pairs[:-1] * base + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(ids), dtype=bool)
    for i in range(3):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def text_counts(text: str | None, lang: str | None) -> tuple:
    """Counts of one text: words, word characters, symbols, repeated lines and
    words, characters by class and uses of the language's common words."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    seen, again = set(), 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
        elif line.strip(WHITE):
            seen.add(line)
    classes = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=8)[:CLASSES]
    uses = [0] * N_COMMON
    if lang in COMMON_WORDS and words:
        count = np.bincount(ids)
        uses = [int(count[numbers[w]]) if (w := c.encode()) in numbers else 0 for c in COMMON_WORDS[lang]]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        again,
        repeated_words(ids),
        classes.tolist(),
        uses,
    )


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<long>, common array<long>"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 2
    for batch in batches:
        texts, langs = batch.column("text"), batch.column("lang")
        rows = [text_counts(t.as_py(), c.as_py()) for t, c in zip(texts, langs)]
        found = [pa.array(col, kind) for col, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        names = [x.split()[0] for x in _COUNTS.split(", ")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), langs, *found], ["key", "lang", *names])


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, base 2."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Count every document and say whether it is kept.

    Returns ``key``, the five counts, ``base_failed`` (too short or mostly
    repetition), ``class_distance`` and ``word_distance`` (null where the text
    is too short to compare or the language has no word list) and ``kept``.

    A null text has no words and fails. Documents without a language are
    compared with each other's. Rows are judged one by one, so repeated rows
    stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    kind = docs.schema[key].dataType.simpleString()
    counted = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(_count_batches, f"key {kind}, lang string, {_COUNTS}")
        .withColumn("lang", F.coalesce("lang", F.lit("")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
        .checkpoint()
    )
    chars = F.aggregate("classes", F.lit(0).cast("long"), lambda s, n: s + n)
    rest = F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda s, n: s + n)
    rated = counted.withColumn("p", _shares(F.col("classes"), chars)).withColumn(
        "w", _shares(F.concat("common", F.array(F.greatest(rest, F.lit(0)))), F.col("n_words"))
    )
    mean = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)])
    references = (
        rated.where(~F.col("base_failed")).groupBy("lang").agg(mean("p", CLASSES).alias("p0"), mean("w", N_COMMON + 1).alias("w0"))
    )
    listed = F.col("lang").isin(*COMMON_WORDS)
    return (
        rated.join(references, "lang", "left")
        .withColumn("class_distance", F.when(chars >= MIN_CLASS_CHARS, _distance(F.col("p"), F.col("p0"))))
        .withColumn("word_distance", F.when(listed & (F.col("n_words") >= MIN_COMMON_WORDS), _distance(F.col("w"), F.col("w0"))))
        .select(
            F.col("key").alias(key),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (
                ~F.col("base_failed")
                & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
            ).alias("kept"),
            "class_distance",
            "word_distance",
        )
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return judge(read_table(spark, data_dir, "documents"))
