"""Merkle manifests against trees built level by level in Python. All rows are made up for the tests."""

import hashlib
import random

import pytest

from tessera.llm.manifest import audit

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(level):
    """Root and, for each leaf, the siblings on its way up."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, node in enumerate(at):
            if (node ^ 1) < len(level):
                paths[i].append(level[node ^ 1])
            at[i] = node // 2
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        leaves = [leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees.append((leaves, *grow(leaves)))
    root, upper = grow([t[1] for t in trees])
    return sorted((x, subroot, root, digest(*path, *higher)) for (leaves, subroot, paths), higher in zip(trees, upper) for x, path in zip(leaves, paths))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    found = [(i, rng.choice(["en", "en", "en", "de", None]), f"text {i} é") for i in range(1500)]
    return [*found, (None, "fr", None), (7, "fr", ""), (7, "fr", "x" * 100_000), (9, "", "a"), (9, "", "a"), (9, "", "a")]


def test_manifest_equals_a_tree_built_by_hand(spark, rows):
    docs = spark.createDataFrame([(*r, r[2], 1, 2) for r in rows], "doc_id long, lang string, text string, shown string, leaf int, root int").repartition(5)
    got = audit(docs, COLUMNS, {"text": "shown"}, group="lang", key="doc_id").collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_do_not_lead_to_the_root(spark, rows):
    docs = spark.createDataFrame([(*r, "changed" if r[0] == 5 else r[2]) for r in rows], "doc_id long, lang string, text string, shown string")
    got = audit(docs, COLUMNS, {"text": "shown"}, group="lang", key="doc_id").collect()
    assert {r.doc_id for r in got if not r.verified} == {5}


def test_small_tables(spark):
    schema = "doc_id long, lang string, text string"
    assert audit(spark.createDataFrame([], schema), COLUMNS, {"text": "text"}, group="lang", key="doc_id").count() == 0
    row = audit(spark.createDataFrame([(1, None, None)], schema), COLUMNS, {"text": "text"}, group="lang", key="doc_id").first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None)) and row.proof_sha256 == digest()
