import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_mod
from tessera.functions.numeric import log_loss_term
from tessera.operators import clicks as ctr
from tessera.plans import clicks
from tests.oracle import assert_same

CASES = [
    ("ingest_click_log", clicks.INGEST_CLICK_LOG_SQL),
    ("click_split", clicks.CLICK_SPLIT_SQL),
    ("click_running_rate", clicks.CLICK_RUNNING_RATE_SQL),
    ("ctr_cardinality", clicks.CTR_CARDINALITY_SQL),
    ("ctr_frequency_buckets", clicks.CTR_FREQUENCY_BUCKETS_SQL),
    ("ctr_hash_features", clicks.CTR_HASH_FEATURES_SQL),
    ("ctr_sparsity", clicks.CTR_SPARSITY_SQL),
    ("ctr_baseline_loss", clicks.CTR_BASELINE_LOSS_SQL),
    ("ctr_onehot_dictionary", clicks.CTR_ONEHOT_DICTIONARY_SQL),
    ("ctr_onehot_encode", clicks.CTR_ONEHOT_ENCODE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_clicks_match_sql(spark, sf_medium, odd_dir, name, sql):
    assert_same(getattr(clicks, name)(spark, sf_medium), sql, sf_medium)
    assert_same(getattr(clicks, name)(spark, odd_dir), sql, odd_dir)


def test_onehot_literals(spark):
    rows = [(0, 1.0, ["mouse", "black"]), (1, 0.0, ["cat", "tabby", "mouse"]), (2, 1.0, ["bear", "black", "salmon"])]
    feats = spark.createDataFrame(
        [(i, y, (j, v)) for i, y, vs in rows for j, v in enumerate(vs)], "line_id long, label double, p struct<feature_id:int,value:string>"
    ).select("line_id", "label", "p.feature_id", "p.value")
    d = ctr.onehot_dictionary(feats)
    assert d.count() == 7 and sorted(r.idx for r in d.collect()) == list(range(7))
    enc = {r.line_id: r for r in ctr.onehot_encode(feats, d, 7, ["line_id", "label"]).collect()}
    assert all(enc[i].n_features == len(rows[i][2]) for i in range(3))


def test_hash_literals(spark):
    df = spark.createDataFrame([("mouse0",), ("black1",), ("bear0",), ("black1",), ("salmon2",)], "k string")
    four = [r.b for r in df.select(md5_mod(F.col("k"), 4).alias("b")).collect()]
    hundred = [r.b for r in df.select(md5_mod(F.col("k"), 100).alias("b")).collect()]
    assert sorted(set(four[:2])) == [2, 3]
    assert sorted(hundred[2:]) == [5, 14, 72]
    wide = spark.createDataFrame([(0, 1.0, ["mouse", "black"])], "line_id long, label double, fields array<string>")
    h = ctr.hashed_features(wide, 4).first()
    assert h.idx == [2, 3] and h.val == [1.0, 1.0]


def test_hash_counts_equal_keys_once(spark):
    # '1' at position 12 and '11' at position 2 both give the key '112'.
    fields = [""] * 39
    fields[12], fields[2] = "1", "11"
    wide = spark.createDataFrame([(0, 0.0, fields)], "line_id long, label double, fields array<string>")
    h = ctr.hashed_features(wide, 2**15).first()
    assert sum(h.val) == len({v + str(i) for i, v in enumerate(fields)})


def test_log_loss_literals(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.01, 0.0), (0.01, 1.0), (0.0, 1.0)], "p double, y double")
    got = [r.l for r in df.select(log_loss_term(F.col("p"), F.col("y")).alias("l")).collect()]
    assert got == pytest.approx([0.69314718056, 0.0100503358535, 4.60517018599, 25.3284360229])


def test_descent_matches_row_by_row_numpy(spark, sf_medium):
    oh = clicks.onehot(spark, sf_medium)
    train = clicks._onehot_training(oh).where("split = 'train'")
    w = ctr.logistic_descent(train, oh.size, [(10.0, 1e-6), (1.0, 1e-3)], 5)
    rows = train.select("label", "idx").collect()
    for c, (step, reg) in enumerate([(10.0, 1e-6), (1.0, 1e-3)]):
        v = np.zeros(oh.size + 1)
        v[-1] = 1.0
        for t in range(1, 6):
            g = np.zeros_like(v)
            for r in rows:
                m = v[-1] + v[r.idx].sum()
                res = 1 / (1 + np.exp(-m)) - r.label
                np.add.at(g, r.idx, res)
                g[-1] += res
            eta = step / np.sqrt(t)
            v = v * (1 - eta * reg) - eta * g / len(rows)
        assert np.allclose(w[c], v, rtol=1e-9, atol=1e-12)


def test_roc_against_pandas(spark, sf_medium):
    scored = clicks._validation_scores(spark, sf_medium).toPandas()
    got = clicks.ctr_roc_curve(spark, sf_medium).toPandas().sort_values("rank")
    s = scored.sort_values(["p", "line_id"], ascending=[False, True]).reset_index(drop=True)
    tpr = s["label"].cumsum() / s["label"].sum()
    fpr = (1 - s["label"]).cumsum() / (1 - s["label"]).sum()
    assert list(got["rank"]) == list(range(1, len(s) + 1))
    assert np.allclose(got["tpr"], tpr) and np.allclose(got["fpr"], fpr)


def test_one_class_roc(spark):
    df = spark.createDataFrame(pd.DataFrame({"line_id": [1, 2, 3], "label": [1.0, 1.0, 1.0], "p": [0.2, 0.9, 0.5]}))
    out = ctr.roc_curve(df).orderBy("rank").collect()
    assert [r.tpr for r in out] == pytest.approx([1 / 3, 2 / 3, 1.0]) and all(r.fpr is None for r in out)


def test_unseen_values_are_dropped(spark, sf_medium):
    enc = clicks.ctr_onehot_encode(spark, sf_medium)
    assert enc.where("split = 'train' and n_features != 39").count() == 0
    assert enc.where("split != 'train' and n_features < 39").count() > 0
    assert enc.count() == clicks.click_split(spark, sf_medium).count()


def test_descent_does_not_depend_on_blocks_and_tasks(spark, sf_medium, monkeypatch):
    oh = clicks.onehot(spark, sf_medium)
    train = clicks._onehot_training(oh).where("split = 'train'")
    params = [(10.0, 1e-6), (1.0, 1e-3)]
    few = ctr.logistic_descent(train, oh.size, params, 4)
    monkeypatch.setattr(ctr, "TASK_ROWS", 300)
    many = ctr.logistic_descent(train, oh.size, params, 4)
    assert np.allclose(few, many, rtol=1e-10, atol=1e-13)


def test_grid_search_equals_numpy(spark, sf_medium):
    iters = 8
    g = clicks.hashed_grid(clicks.parsed_clicks(spark, sf_medium).good, iters=iters)
    data = g.data.toPandas()
    x = np.zeros((len(data), clicks.BUCKETS + 1))
    x[:, -1] = 1
    for row, (idx, val) in enumerate(zip(data.idx, data.val)):
        x[row, idx] = val
    y, train, held = data.label.to_numpy(), (data.split == "train").to_numpy(), (data.split == "validation").to_numpy()
    losses = []
    for c, (step, reg) in enumerate(clicks.GRID):
        v = np.zeros(x.shape[1])
        v[-1] = 1
        for t in range(1, iters + 1):
            eta = step / np.sqrt(t)
            with np.errstate(over="ignore"):
                v = v * (1 - eta * reg) - eta * (1 / (1 + np.exp(-x[train] @ v)) - y[train]) @ x[train] / train.sum()
        assert np.allclose(g.weights[c], v, rtol=1e-8, atol=1e-10)
        p = 1 / (1 + np.exp(-np.clip(x[held] @ v, -20, 20)))
        losses.append(-np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)))
    assert np.allclose(g.losses, losses) and g.best == np.argmin(losses)


def test_feature_importance_equals_encoding_changed_lines(spark, sf_small, monkeypatch):
    monkeypatch.setattr(clicks, "HASHED_ITERS", 5)
    monkeypatch.setattr(clicks.hashed_grid, "__defaults__", (clicks.GRID, 5))
    g = clicks.hashed_grid(clicks.parsed_clicks(spark, sf_small).good)
    w = g.weights[g.best]
    lines = clicks.split_lines(spark, sf_small).where("split = 'test'").orderBy("line_id").collect()

    def loss(fields):
        total = 0.0
        for line, values in zip(lines, fields):
            keys = {v + str(i) for i, v in enumerate(values)}
            margin = w[-1] + sum(w[int(hashlib.md5(k.encode()).hexdigest(), 16) % clicks.BUCKETS] for k in keys)
            p = 1 / (1 + np.exp(-np.clip(margin, -20, 20)))
            total -= np.log(p if line.label else 1 - p)
        return total / len(lines)

    got = {r.feature_id: r for r in clicks.click_feature_importance(spark, sf_small).collect()}
    assert sorted(got) == list(range(39))
    own = [line.fields for line in lines]
    for f in (0, 7, 38):
        changed = [[*v[:f], own[(i + 1) % len(own)][f], *v[f + 1 :]] for i, v in enumerate(own)]
        assert got[f].log_loss == pytest.approx(loss(changed)) and got[f].model_loss == pytest.approx(loss(own))


def test_click_model_beats_the_click_rate_and_writes_the_quarantine(spark, sf_medium, tmp_path):
    loss = {(r.model, r.split): r.log_loss for r in clicks.click_model(spark, sf_medium).collect()}
    assert all(loss["hashed", s] < loss["baseline", s] for s in ("validation", "test"))
    written = clicks.write_clicks(spark, sf_medium, str(tmp_path / "clicks"))
    parsed = clicks.parsed_clicks(spark, sf_medium)
    assert sorted(written.bad.collect()) == sorted(parsed.bad.collect()) != []
    assert written.good.count() == parsed.good.count()


def test_join_descent_equals_broadcast_descent(spark, sf_small, monkeypatch):
    oh = clicks.onehot(spark, sf_small)
    train = clicks._onehot_training(oh).where("split = 'train'")
    params = [(10.0, 1e-6), (1.0, 1e-3)]
    small = ctr.logistic_descent(train, oh.size, params, 3)
    monkeypatch.setattr(ctr, "MAX_BROADCAST_WEIGHTS", 10)
    table = ctr.logistic_descent(train, oh.size, params, 3)
    assert np.allclose(ctr.weights_matrix(table, len(params), oh.size), small, rtol=1e-10, atol=1e-13)


def test_onehot_plans_beyond_broadcast_bound(spark, sf_small, monkeypatch):
    # Both paths run the same few steps; the equality does not depend on their number.
    monkeypatch.setattr(clicks, "ONEHOT_ITERS", 3)
    small_fit = {(r.feature_id, r.value): r.weight for r in clicks.ctr_logistic_fit(spark, sf_small).collect()}
    small_p = {r.line_id: r.p for r in clicks.ctr_validation_scores(spark, sf_small).collect()}
    monkeypatch.setattr(ctr, "MAX_BROADCAST_WEIGHTS", 10)
    big_fit = {(r.feature_id, r.value): r.weight for r in clicks.ctr_logistic_fit(spark, sf_small).collect()}
    big_p = {r.line_id: r.p for r in clicks.ctr_validation_scores(spark, sf_small).collect()}
    assert big_fit.keys() == small_fit.keys()
    assert all(abs(big_fit[k] - small_fit[k]) < 1e-9 for k in small_fit)
    assert big_p.keys() == small_p.keys() and all(abs(big_p[k] - small_p[k]) < 1e-9 for k in small_p)


def test_strict_encoding(spark, sf_medium):
    strict = {r.line_id: r.indices for r in clicks.ctr_onehot_encode_train(spark, sf_medium).collect()}
    loose = {r.line_id: r.indices for r in clicks.ctr_onehot_encode(spark, sf_medium).where("split = 'train'").collect()}
    assert strict == loose
    oh = clicks.onehot(spark, sf_medium)
    from tessera.sources.clicks import long_features

    feats = long_features(oh.lines.where("split = 'validation'"), keep=("split",))
    with pytest.raises(Exception, match="unseen feature value"):
        ctr.onehot_encode(feats, oh.dictionary, oh.size, ["line_id", "label", "split"], strict=True).collect()


def test_gradient_blocks_store_few_bytes_for_each_value():
    import pickle

    rng = np.random.default_rng(1)
    lines, per_line, d = 2_000, 39, 5_000
    rows = np.repeat(np.arange(lines, dtype=np.int32), per_line)
    idx = (d * rng.random(len(rows)) ** 4).astype(np.int32)
    val, label = rng.choice([1.0, 1.0, 1.0, 2.5], len(rows)), rng.integers(0, 2, lines).astype(float)
    weights = rng.normal(size=(d + 1, 3))
    x = np.zeros((lines, d + 1))
    np.add.at(x, (rows, idx), val)
    x[:, -1] = 1
    want = x.T @ (1 / (1 + np.exp(-x @ weights)) - label[:, None])
    assert np.allclose(ctr._gradient(weights, ctr._Block(rows, idx, val, label)), want)
    assert len(pickle.dumps(ctr._Block(rows, idx, np.ones(len(rows)), label))) < 8 * len(rows)


def test_hashed_features_count_keys_that_share_a_bucket(spark):
    lines = spark.createDataFrame([(1, ["a", "b", "c", "a"]), (2, ["a"]), (3, [])], "line_id long, fields array<string>")
    for buckets in (2, 2**15):
        for row in ctr.hashed_features(lines, buckets).collect():
            keys = {f"{v}{i}" for i, v in enumerate(row["fields"])}
            want = Counter(int(hashlib.md5(k.encode()).hexdigest(), 16) % buckets for k in keys)
            assert list(zip(row["idx"], row["val"])) == sorted(want.items())


def test_large_groups_are_summed_together_with_small_ones():
    rng = np.random.default_rng(2)
    group = np.concatenate((np.zeros(1_000, np.int64), np.full(ctr.RUN_MEMBERS, 3), rng.integers(5, 50, 300)))
    member = rng.integers(0, 400, len(group))
    sums, table, out = ctr._Sums(group, member), rng.normal(size=(400, 2)), np.ones((60, 2))
    assert len(sums.turns) == ctr.RUN_MEMBERS and sum(map(len, sums.turns)) == len(member)
    want = out.copy()
    np.add.at(want, group, table[member])
    sums.add(table, out)
    assert np.allclose(out, want)
