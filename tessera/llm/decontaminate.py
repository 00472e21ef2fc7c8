"""Finding and removing benchmark passages with a generalised suffix automaton.

All test items, as normalised words, go into one automaton. A document's words
are streamed through it, tracking the longest match that ends at each word; a
match of ``WINDOW`` words, or of a whole shorter item, is a leaked passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

WINDOW = 10
#: Words of test items in one automaton (about 100 MB in a Python worker).
#: A longer list is split and the documents pass once for each part.
MAX_AUTOMATON_WORDS = 200_000
#: Documents of which a larger share is leaked are dropped, not cut.
MAX_COVERAGE = 0.5

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters a to z and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences that knows which item each
    window belongs to."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        for _, words in numbered:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.shortest = min([window, *(len(words) for _, words in numbered)])
        # Each state's ancestor that holds the strings of ``window`` words.
        self.at_window = [0] * len(self.link)
        for v in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.length[v] >= window:
                self.at_window[v] = v if self.length[self.link[v]] < window else self.at_window[self.link[v]]
        self.items: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in numbered:
            state = 0
            for i, w in enumerate(words):
                state = self.next[state][w]
                if i + 1 >= window:
                    self.items.setdefault(self.at_window[state], set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))

    def _extend(self, last: int, w: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if w in nxt[last]:
            q = nxt[last][w]
            return q if length[q] == length[last] + 1 else self._split(last, w, q)
        cur = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and w not in nxt[p]:
            nxt[p][w] = cur
            p = link[p]
        if p >= 0:
            q = nxt[p][w]
            link[cur] = q if length[q] == length[p] + 1 else self._split(p, w, q)
        return cur

    def _split(self, p: int, w: int, q: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Word spans [start, end) covered by windows, merged, and their items."""
        spans: list[list[int]] = []
        found: set[str | None] = set()
        known = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= self.shortest:
                self._stream(known[a:b].tolist(), a, spans, found)
        return spans, found

    def _stream(self, ids: list[int], at: int, spans: list[list[int]], found: set[str | None]) -> None:
        nxt, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for end, w in enumerate(ids, at + 1):
            while state and w not in nxt[state]:
                state = link[state]
                matched = length[state]
            if w in nxt[state]:
                state = nxt[state][w]
                matched += 1
            if matched < self.shortest:
                continue
            longest = 0
            if matched >= window:
                longest = window
                found |= self.items[self.at_window[state]]
            v = state if self.short else 0
            while v > 0:
                for n, name in self.short.get(v, ()):
                    if n <= matched:
                        longest = max(longest, n)
                        found.add(name)
                v = link[v]
            if longest:
                start = end - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])


def _automata(items: DataFrame, item: str, text: str) -> Iterator[ItemAutomaton]:
    part, size = [], 0
    for row in items.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        words = normal_words(row[1])
        if part and size + len(words) > MAX_AUTOMATON_WORDS:
            yield ItemAutomaton(part)
            part, size = [], 0
        part.append((row[0], words))
        size += len(words)
    yield ItemAutomaton(part)


_FOUND = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def find_passages(docs: DataFrame, items: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", into: str = "leak") -> DataFrame:
    """Add the column ``into``, a struct of ``n_words``, ``spans`` (word positions from, to) and
    ``items`` (ids of the items found, as strings) to every document.

    Null texts have no words. An item without words never occurs; an item
    without an id marks words but is not listed. Repeated rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shape = "struct<n_words:bigint,spans:array<struct<from:bigint,to:bigint>>,items:array<string>>"
    marked = docs.withColumn(into, F.lit(None).cast(shape))
    for i, automaton in enumerate(_automata(items, item, item_text)):
        if i:
            marked = marked.checkpoint()
        shared = spark.sparkContext.broadcast(automaton)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = []
                for value, earlier in zip(batch.column(text), batch.column(into)):
                    words = normal_words(value.as_py())
                    spans, found = shared.value.matches(words)
                    before = earlier.as_py() or {"spans": [], "items": []}
                    spans = merged([*spans, *([s["from"], s["to"]] for s in before["spans"])])
                    names = sorted({*before["items"], *(x for x in found if x is not None)})
                    leaks.append({"n_words": len(words), "spans": [{"from": a, "to": b} for a, b in spans], "items": names})
                kind = pa.struct([("n_words", pa.int64()), ("spans", _FOUND), ("items", pa.list_(pa.string()))])
                columns = [pa.array(leaks, kind) if n == into else c for n, c in zip(batch.schema.names, batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        marked = marked.mapInArrow(scan, marked.schema)
    return marked


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words at the given positions."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return "".join([*kept, text[at:]])


def _n_hit(leak: str = "leak") -> F.Column:
    return F.aggregate(f"{leak}.spans", F.lit(0).cast("long"), lambda s, x: s + x["to"] - x["from"])


def clean(docs: DataFrame, items: DataFrame, *, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The documents without leaked passages, with the same columns.

    Passages are cut out of the text; a document that is mostly passages
    (over ``MAX_COVERAGE`` of its words) is dropped. Clean documents pass
    unchanged.
    """
    marked = find_passages(docs, items, text=text, into="__leak").where(_n_hit("__leak") <= MAX_COVERAGE * F.col("__leak.n_words"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["from"], s["to"]) for s in found]) for t, found in zip(texts, spans)])

    leaked = marked.where(F.size("__leak.spans") > 0).withColumn(text, cut(text, "__leak.spans"))
    if n_chars in docs.columns:
        leaked = leaked.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return marked.where(F.size("__leak.spans") == 0).unionByName(leaked).drop("__leak")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_passages(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "leak")
    return marked.select(
        "doc_id",
        F.col("leak.n_words").alias("n_words"),
        _n_hit().alias("n_hit"),
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ",").cast("binary"), 256).alias("items_sha256"),
        (_n_hit() > 0).alias("contaminated"),
    )
