"""Hard negatives against a search over all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import mine, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, score int, id int"


def expected(rows):
    known = {}
    for number, label, vector, *_ in rows:
        if number is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[number] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    out = []
    for a in (k for k in known if k % 50 == 0):
        score = {k: sum(x * y for x, y in zip(known[a][1], v)) for k, (_, v) in known.items()}
        ranked = sorted((k for k in known if k != a), key=lambda k: (-score[k], k))
        for p in [k for k in ranked if known[k][0] == known[a][0]][:5]:
            near = [k for k in ranked if known[k][0] != known[a][0] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            out += [(a, p, i, k, score[p], score[k]) for i, k in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("labels", [3, 40])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, labels):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 50)
    rng = np.random.default_rng(labels)
    centres = rng.normal(size=(labels, 37))
    rows = []
    for i in range(900):
        label = int(rng.integers(labels))
        vector = (0.2 * centres[label] + 0.15 * rng.normal(size=37)).astype(np.float32).tolist()
        rows.append((i, label, rows[-3][2] if i % 5 == 4 else vector, 1, 2))
    odd = [(950, 1, None, 1, 2), (951, None, [0.1], 1, 2), (None, 1, [0.1], 1, 2), (1000, 1, [float("nan")], 1, 2), (1001, 1, [None, 0.2], 1, 2), (1050, 1, [0.5, 0.5], 1, 2), (1100, 1, [], 1, 2), rows[50], rows[51]]
    got = mine(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows + odd)


def test_no_rows_give_no_negatives(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 99, 67), (130, 40, 257)])
@pytest.mark.parametrize("largest", [300, 2**31])
def test_strassen_equals_the_plain_product(shape, largest):
    rng = np.random.default_rng(0)
    m, n, p = shape
    a, b = rng.integers(-largest, largest, (m, n)), rng.integers(-largest, largest, (n, p))
    assert (strassen(a, b) == a @ b).all()
