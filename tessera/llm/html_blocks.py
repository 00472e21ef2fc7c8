"""Main text of web pages by a recurrent block labeller.

A page is a sequence of leaf blocks. Each has a vector of its hashed tag path
and its hashed words; a bidirectional LSTM reads the whole sequence, so every
block is labelled as main text or not with the page around it in view.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

PATH_DIMS, WORD_DIMS, HIDDEN = 128, 32, 16
#: Pages the labeller is trained on, made from the layouts below.
TRAINING_PAGES, EPOCHS = 800, 12
#: Blocks labelled at once, padding included.
BATCH_BLOCKS = 16_384

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>
    |<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b(?:[^>"']|"[^"]*"|'[^']*')*(?:>.*?(?:</(?P=raw)\s*>|$)|$)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Tags that hold blocks, and tags that end one block and start another.
CONTAINERS = set("html head body main article section div nav header footer aside ul ol dl table form fieldset figure details blockquote dialog menu button label".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre caption figcaption summary legend address hr option".split())


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Leaf blocks of a page in order: the tags, classes and ids above each, and its
    text with character references decoded and white space runs made one space."""
    page = page or ""
    path: list[tuple[str, list[str]]] = []
    # How many open tags there are of each kind and for each name, so that deep pages take no longer.
    opened: Counter[str] = Counter()
    above: dict[str, int] = {}
    leaf, parts, blocks, at = "", [], [], 0

    def flush() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append((tuple(dict.fromkeys([*above, leaf or "text"])), text))
        parts.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in CONTAINERS:
            flush()
            leaf = ""
            if not m["end"]:
                names = " ".join(next(filter(None, g), "") for g in _NAMES.findall(m["attrs"])) if m["attrs"] else ""
                path.append((tag, [tag, *filter(None, re.split(r"[\s_-]+", names.lower()))]))
                opened[tag] += 1
                for name in path[-1][1]:
                    above[name] = above.get(name, 0) + 1
            elif opened[tag]:
                closed = ""
                while closed != tag:
                    closed, names = path.pop()
                    opened[closed] -= 1
                    for name in names:
                        above[name] -= 1
                        if not above[name]:
                            del above[name]
        elif tag in LEAVES:
            flush()
            leaf = "" if m["end"] else tag
    if at < len(page):
        parts.append(page[at:])
    flush()
    return blocks


@lru_cache(100_000)
def _path_bins(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({zlib.crc32(name.encode()) % PATH_DIMS for name in path})


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row for each block: tag path bins, shares of hashed words, log length."""
    out = np.zeros((len(blocks), PATH_DIMS + WORD_DIMS + 1), np.float32)
    for row, (path, text) in zip(out, blocks):
        row[list(_path_bins(path))] = 1
        words = text.encode("utf-8", "replace").lower().split()
        bins = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_DIMS
        row[PATH_DIMS:-1] = np.bincount(bins, minlength=WORD_DIMS) / max(len(words), 1)
        row[-1] = np.log1p(len(words)) / 8
    return out


class BlockLabeller:
    """Bidirectional LSTM with one logistic output for each block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        dims = PATH_DIMS + WORD_DIMS + 1
        shape = {"w": (dims, 4 * HIDDEN), "u": (HIDDEN, 4 * HIDDEN), "b": (4 * HIDDEN,)}
        self.weights = {k + d: (rng.normal(0, 0.1, s) if k != "b" else np.ones(s) * 0.1).astype(np.float32) for d in "fb" for k, s in shape.items()}
        self.weights |= {"out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction; x is (time, pages, dims)."""
        w, u, b = (self.weights[k + way] for k in "wub")
        given = x @ w + b
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = given[t] + h @ u
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            before = (h, c)
            c = (f * c + i * g) * m
            h = o * np.tanh(c) * m
            states[t] = h
            if trace is not None:
                trace.append((t, i, f, o, g, c, m, *before))
        return states

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, "f"), self._run(x, mask, "b")], axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])))

    def _gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        traces: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._run(x, mask, d, traces[d]) for d in "fb"], axis=2)
        error = (1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"]))) - y) * mask / mask.sum()
        grads = {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True)[0]}
        for k, d in enumerate("fb"):
            u, dz = self.weights["u" + d], np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            du, dh, dc = np.zeros_like(u), 0, 0
            for t, i, f, o, g, c, m, h0, c0 in reversed(traces[d]):
                dh = (dh + error[t][:, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]) * m
                tanh = np.tanh(c)
                dc = (dc + dh * o * (1 - tanh**2)) * m
                dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                du += h0.T @ dz[t]
                dh, dc = dz[t] @ u.T, dc * f
            grads |= {"w" + d: np.einsum("tpd,tpz->dz", x, dz, optimize=True), "u" + d: du, "b" + d: dz.sum(axis=(0, 1))}
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.02, batch: int = 25) -> "BlockLabeller":
        """Adam over batches of pages of similar length, with steps that shrink to nothing."""
        pages = sorted(pages, key=lambda p: len(p[1]))
        groups = [padded([x for x, _ in pages[i : i + batch]], [y for _, y in pages[i : i + batch]]) for i in range(0, len(pages), batch)]
        rng, step = np.random.default_rng(11), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            now = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(groups)):
                step += 1
                for k, g in self._gradients(*groups[i]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    self.weights[k] = self.weights[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            n = max(1, BATCH_BLOCKS // len(pages[order[-1]]))
            part, order = order[-n:], order[:-n]
            x, mask, _ = padded([pages[i] for i in part])
            found = self.probabilities(x, mask) > 0.5
            for j, i in enumerate(part):
                out[i] = found[: len(pages[i]), j]
        return out


def padded(pages: list[np.ndarray], labels: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays (time, page, ...) of vectors, of which blocks exist, and of labels."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), PATH_DIMS + WORD_DIMS + 1), np.float32)
    mask, y = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
    for j, page in enumerate(pages):
        x[: len(page), j], mask[: len(page), j] = page, 1
        if labels is not None:
            y[: len(page), j] = labels[j]
    return x, mask, y


#: Layout words of training pages: wrappers of the main text, then of everything else.
MAIN = ["article", "main", "div content", "div post", "div entry content", "div article body", "section story", "div main text"]
OTHER = (
    "nav|ul menu|div menu|div navbar|header|div header|div breadcrumb|footer|div footer|aside|div sidebar|div widget|div ad|div ads|div advert|div banner|"
    "div sponsored|div promo|div cookie notice|div notice|div consent|div popup|div newsletter|form|div login|div search|div comments|section comments|"
    "div comment list|div replies|div related|div share|div social"
).split("|")
#: Wrappers that tell nothing: there the text and its place have to decide.
PLAIN = ["div", "div row col md 8", "div row col md 4", "div row col sm 3", "div container", "div left", "div right", "div box", "table", "table", "section", "div grid cell"]
PLAIN_SHARE = 0.35
PHRASES = ["home", "about us", "sign in", "we use cookies", "accept all", "read more", "share this", "subscribe now", "all rights reserved", "reply", "posted by", "related stories", "search", "menu"]


def training_page(rng: np.random.Generator) -> tuple[list[tuple[tuple[str, ...], str]], list[bool]]:
    """Blocks of an invented page and which of them are main text."""
    word = lambda: "".join(rng.choice(list("aeioubcdfglmnprstv"), rng.integers(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    around = ["html", "body", *(["div", "page", "wrapper"] if rng.random() < 0.3 else [])]
    blocks, labels = [], []
    plain = rng.random() < PLAIN_SHARE
    pick = lambda kinds: (PLAIN if plain else kinds)[rng.integers(len(PLAIN if plain else kinds))].split()

    def other(above: list[str]) -> None:
        kind = pick(OTHER)
        # Without telling wrappers only short texts can be known as not being main text.
        listed = plain or rng.random() < 0.5
        cells = [["ul", "li"], ["td" if "table" in kind else "text"], ["p"]][rng.integers(3)]
        for _ in range(rng.integers(1, 9 if listed else 4)):
            text = PHRASES[rng.integers(len(PHRASES))] if rng.random() < 0.4 else prose(rng.integers(1, 5 if listed else 40))
            blocks.append((tuple(dict.fromkeys([*above, *kind, *(cells if plain else ["ul", "li"] if listed else [["p", "text", "h3"][rng.integers(3)]])])), text))
            labels.append(False)

    for _ in range(rng.integers(0, 5)):
        other(around)
    main = [*around, *pick(MAIN)]
    # Some articles have only short lines; their wrappers tell what they are.
    longest = 1.5 if not plain and rng.random() < 0.2 else 5
    for i in range(rng.integers(1, 16)):
        leaf = "h1" if i == 0 and rng.random() < 0.8 else ["p", "p", "p", "p", "p", "h2", "li", "pre", "td" if "table" in main else "text", "figcaption"][rng.integers(10)]
        path = [*main, *(["ul"] if leaf == "li" else ["figure"] if leaf == "figcaption" else ["blockquote"] if rng.random() < 0.05 else []), leaf]
        blocks.append((tuple(dict.fromkeys(path)), prose(int(np.exp(rng.uniform(2.5 if plain and leaf in ("p", "td", "text") else 0, longest))))))
        labels.append(True)
        if not plain and rng.random() < 0.06:
            other(main)
    for _ in range(rng.integers(0, 5)):
        other(main if not plain and rng.random() < 0.15 else around)
    return blocks, labels


@lru_cache(1)
def trained_labeller(seed: int = 3) -> BlockLabeller:
    """The labeller fitted on invented pages; the same weights on every call."""
    rng = np.random.default_rng(seed)
    made = [training_page(rng) for _ in range(TRAINING_PAGES)]
    return BlockLabeller().fit([(block_vectors(b), np.array(y, np.float32)) for b, y in made])


def extract(pages: DataFrame, *, html_column: str = "html", text: str = "main_text") -> DataFrame:
    """Add each page's main text: its main blocks in page order, one to a line.

    A null, empty or all-boilerplate page has an empty text. Broken markup is
    read as far as it goes. All other columns and repeated rows are kept.
    """
    spark = pages.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(trained_labeller())
    out = pages.withColumn(text, F.lit(None).cast("string"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = [page_blocks(v.as_py()) for v in batch.column(html_column)]
                main = model.value.label([block_vectors(b) for b in found])
                texts = ["\n".join(t for (_, t), keep in zip(b, kept) if keep) for b, kept in zip(found, main)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text else c for n, c in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return out.mapInArrow(label, out.schema)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
