"""Remove passages that occur more than once in a corpus.

Every run of ``window`` words that starts anywhere else too is removed, whole
texts included. To find them without shuffling a hash of each run, every window
is represented by its rarest-looking phrase (the one with the smallest hash):
equal windows choose the same phrase, and neighbouring windows mostly share
theirs. Only where a phrase recurs with different words around it are single
windows compared. The recurring passages confirmed in a batch of documents are
compiled into Aho-Corasick automata of bounded size, and all its documents are
streamed through them to find every occurrence word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import mix
from tessera.llm.storage import discard, saved
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Words of the phrase that represents a window.
PHRASE = 8
#: Words that the phrases of one automaton have together.
AUTOMATON_WORDS = 500_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """Hashes of all runs of a text's words, from sums of the words' hashes times powers of a base."""

    def __init__(self, words: list[str]):
        # Spark starts all Python workers with one hash seed.
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        steps = np.full(len(words) + 1, _BASE, np.uint64)
        steps[0] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes) * np.cumprod(steps)[:-1], dtype=np.uint64)))
        steps[1:] = _INVERSE
        self.back = np.cumprod(steps)

    def ids(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])


def spans(runs: Runs, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows that chose the same phrase: id of the phrase, id of all words
    they cover, first window and number of windows."""
    count = len(runs.sums) - window
    phrases = runs.ids(np.arange(len(runs.sums) - PHRASE), PHRASE)
    chosen = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1).argmin(axis=1) + np.arange(count)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    n = np.diff(first, append=count)
    return phrases[chosen[first]], runs.ids(first, n + window - 1), first, n


def _mark(texts: DataFrame, window: int) -> DataFrame:
    """The spans of every document and how often it has each."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], [], []]
            for doc, text in zip(batch.column("doc").to_numpy(), batch.column("text")):
                words = _WORD.findall(text.as_py() or "")
                if len(words) < window:
                    continue
                phrase, span, *_ = spans(Runs(words), window)
                _, at, n = np.unique(span, return_index=True, return_counts=True)
                for parts, part in zip(found, (phrase[at], span[at], np.full(len(at), doc, np.int64), n)):
                    parts.append(part)
            if found[0]:
                columns = [pa.array(np.concatenate(parts).view(np.int64)) for parts in found]
                yield pa.RecordBatch.from_arrays(columns, ["phrase", "span", "doc", "n"])

    return texts.mapInArrow(mark, "phrase long, span long, doc long, n long")


def _windows(texts: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    """Ids of the windows of the spans asked for, from one document that has them."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                runs = Runs(_WORD.findall(text.as_py()))
                phrase, span, first, n = spans(runs, window)
                _, once = np.unique(span, return_index=True)
                for i in once[np.isin(span[once].view(np.int64), wanted.as_py())]:
                    rows.append((phrase[i].view(np.int64), span[i].view(np.int64), runs.ids(np.arange(first[i], first[i] + n[i]), window).view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["phrase", "span", "windows"])

    homes = asked.groupBy("doc").agg(F.collect_list("span").alias("wanted"))
    listed = texts.join(homes, "doc").select("text", "wanted").mapInArrow(list_windows, "phrase long, span long, windows array<long>")
    # Rows that were repeated whole are listed more than once.
    return listed.dropDuplicates(["phrase", "span"])


def recurring_spans(texts: DataFrame, window: int) -> DataFrame:
    """For every document with windows that occur more than once their ``spans``: the id of
    each and the ``parts``, those of its windows that recur, or null for all."""
    marked = saved(_mark(texts, window))
    recurring = marked.groupBy("phrase").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("phrase")
    places = saved(marked.join(recurring, "phrase"))
    discard(marked)
    known = saved(places.groupBy("phrase", "span").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")))
    # A phrase with one span only has it more than once, with all its windows.
    varied = known.groupBy("phrase").agg(F.count(F.lit(1)).alias("spans")).where(F.col("spans") > 1).select("phrase")
    listed = saved(_windows(texts, known.join(varied, "phrase"), window))

    windows = known.drop("doc").join(listed, ["phrase", "span"]).select("phrase", "span", "n", F.posexplode("windows").alias("at", "id"))
    again = windows.groupBy("phrase", "id").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("phrase", "id")
    parts = windows.where("n = 1").join(again, ["phrase", "id"]).groupBy("phrase", "span").agg(F.collect_list("at").alias("parts"))
    whole = known.where("n > 1").select("phrase", "span", F.lit(None).cast("array<int>").alias("parts"))
    found = places.select("phrase", "span", "doc").join(parts.unionByName(whole), ["phrase", "span"])
    result = saved(found.groupBy("doc").agg(F.collect_set(F.struct("span", "parts")).alias("spans")))
    discard(places, known, listed)
    return result


def passages(words: list[str], found: list[dict], window: int) -> list[list[str]]:
    """The longest runs of words of a text all of whose windows recur."""
    if not found:
        return []
    parts = {f["span"]: f["parts"] for f in found}
    _, span, first, n = spans(Runs(words), window)
    recurs = np.zeros(len(words) - window + 3, bool)
    for s, i, k in zip(span.view(np.int64).tolist(), first, n):
        if s in parts:
            recurs[1 + i + (np.arange(k) if parts[s] is None else np.array(parts[s]))] = True
    start, end = np.flatnonzero(recurs[1:] != recurs[:-1]).reshape(-1, 2).T
    return [words[i : j + window - 1] for i, j in zip(start, end)]


def _covered(words: list[int], automata: list[ahocorasick.Automaton]) -> np.ndarray:
    """Which words lie in an occurrence of a phrase."""
    edges = np.zeros(len(words) + 1, np.int64)
    text = tuple(words)
    for automaton in automata:
        found = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
        np.add.at(edges, found[:, 0] + 1 - found[:, 1], 1)
        np.add.at(edges, found[:, 0] + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _compile(phrases: Iterator[list[int]], largest: int) -> list[ahocorasick.Automaton]:
    """Automata that find all phrases, each with about ``largest`` words of them."""
    automata, room = [], 0
    for phrase in phrases:
        if room <= 0:
            automata.append(ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE))
            room = largest
        automata[-1].add_word(tuple(phrase), len(phrase))
        room -= len(phrase)
    for automaton in automata:
        automaton.make_automaton()
    return automata


def cut_texts(texts: list[list[str]], phrases: list[list[list[str]]], largest: int = AUTOMATON_WORDS) -> Iterator[tuple[str, int]]:
    """Texts without the phrases, each text with the list of those that it has, and the
    number of words removed. Texts share automata as long as their phrases fit into one."""
    start = 0
    while start < len(texts):
        end, size = start + 1, sum(map(len, phrases[start]))
        while end < len(texts) and (size := size + sum(map(len, phrases[end]))) <= largest:
            end += 1
        numbers: dict[str, int] = {}
        coded = lambda words: [numbers.setdefault(w, len(numbers)) for w in words]
        automata = _compile((coded(p) for own in phrases[start:end] for p in own), largest)
        for words, own in zip(texts[start:end], phrases[start:end]):
            gone = _covered(coded(words), automata) if own else np.zeros(len(words), bool)
            yield " ".join(w for w, g in zip(words, gone) if not g), int(gone.sum())
        start = end


def cut_repeats(docs: DataFrame, *, window: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words of any window that starts at another place too.

    Words are runs of characters other than space and ASCII tab to carriage return, taken
    as they are. A place is a position in any row's text, the same one included, so rows
    repeated whole lose all their windows. What recurs is judged on the given texts.
    Returns ``key``, ``text`` (the kept words, joined by spaces), ``n_words`` and
    ``n_removed``, one row for each input row. Null and empty texts have no words; texts
    shorter than ``window`` are kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("doc"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_WORD.findall(t.as_py() or "") for t in batch.column("text")]
            phrases = [passages(w, s, window) for w, s in zip(words, batch.column("spans").to_pylist())]
            kept = [*cut_texts(words, phrases)]
            columns = [pa.array([k[0] for k in kept], pa.string()), pa.array(map(len, words), pa.int64()), pa.array([k[1] for k in kept], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "text", "n_words", "n_removed"])

    listed = texts.join(recurring_spans(texts, window), "doc", "left").select("key", "text", "spans")
    return listed.mapInArrow(cut, f"key {kind}, text string, n_words long, n_removed long").withColumnRenamed("key", key)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 35 words or more that recur."""
    cut = cut_repeats(read_table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
