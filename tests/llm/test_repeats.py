"""Repeated passages against a count of all windows. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tessera.llm import repeats

WINDOW = 12


def expected(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    out = []
    for (key, _), words in zip(rows, split):
        gone = {i + j for i in range(len(words) - WINDOW + 1) if seen[tuple(words[i : i + WINDOW])] > 1 for j in range(WINDOW)}
        out.append((key, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    passages = [words(rng.randrange(8, 60)) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = words(rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            whole = rng.choice(passages)
            start = rng.randrange(len(whole))
            text += whole[start : start + rng.randrange(60)] + words(rng.randrange(20))
        texts.append(text)
    for i in range(20):  # near copies
        copy = list(texts[7] + texts[8])
        copy[i % max(len(copy), 1)] = "changed"
        texts.append(copy)
    made = [(i, "\t ".join(t)) for i, t in enumerate(texts)]
    return made + [(200, None), (201, ""), (202, " \n"), (203, "a " * 100), (204, "a\x1fb\x85c " * 11), (205, "a b " * 5000), (None, made[3][1]), made[3], made[3]]


def test_exactly_the_recurring_windows_are_cut(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, doc string, passages string").repartition(4)
    got = repeats.cut_repeats(docs, window=WINDOW)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_no_documents(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string"), window=WINDOW).count() == 0


@pytest.mark.parametrize("largest", [1, 5, 1000])
def test_small_automata_find_the_same(largest):
    texts = ["a b c d e".split(), "b c x".split(), [], "c d c d".split()]
    phrases = [[["b", "c"], ["e"]], [["b", "c"]], [], [["c", "d"], ["d", "c", "d"]]]
    assert list(repeats.cut_texts(texts, phrases, largest))[1:] == [("x", 2), ("", 0), ("", 4)]
