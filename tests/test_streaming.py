import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import clicks, films, streams, weblog
from tessera.streaming import access_log as logs
from tessera.streaming import clicks as cstream
from tessera.streaming import ratings as rstream


def _stage(spark, df, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files, one per range of ``order_col``,
    in a fresh folder, oldest first, so a file stream sees them in order."""
    root = tempfile.mkdtemp(prefix="tessera-stream-src-")
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(f"{root}/part={i:03d}")
    flat = tempfile.mkdtemp(prefix="tessera-stream-in-")
    for i in range(parts):
        part_dir = f"{root}/part={i:03d}"
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part_dir, name), os.path.join(flat, f"{i:03d}-{name}"))
                os.utime(os.path.join(flat, f"{i:03d}-{name}"), (1_700_000_000 + i, 1_700_000_000 + i))
    return flat


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _drop_last_commit(state_dir):
    """Forget that the last batch finished, as after a crash before its commit."""
    commits = os.path.join(state_dir, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_stream_survives_restarts(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet")
    src = _stage(spark, lines, 4, "line_id")
    state = tempfile.mkdtemp(prefix="tessera-stream-state-")
    logs.ingest_stream(spark, src, state, max_files_per_trigger=1, once=True)
    logs.ingest_stream(spark, src, state, max_files_per_trigger=1, once=True)
    _drop_last_commit(state)
    logs.ingest_stream(spark, src, state, max_files_per_trigger=1)
    logs.ingest_stream(spark, src, state, max_files_per_trigger=1)
    want = weblog.parsed_log(spark, sf_small)
    cols = list(want.good.columns)
    assert _rows(logs.ingested_requests(spark, state), cols) == _rows(want.good, cols)
    assert _rows(logs.ingested_quarantine(spark, state), ["line_id", "line"]) == _rows(want.bad, ["line_id", "line"])


def test_status_and_daily_streams_equal_batch(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet")
    src = _stage(spark, lines, 3, "line_id")
    s1 = tempfile.mkdtemp(prefix="tessera-stream-state-")
    s2 = tempfile.mkdtemp(prefix="tessera-stream-state-")
    logs.status_counts_stream(spark, src, s1, max_files_per_trigger=1, once=True)
    logs.daily_hosts_stream(spark, src, s2, max_files_per_trigger=1, once=True)
    _drop_last_commit(s1)
    logs.status_counts_stream(spark, src, s1, max_files_per_trigger=1)
    logs.daily_hosts_stream(spark, src, s2, max_files_per_trigger=1)
    assert _rows(logs.current_status_counts(spark, s1), ["response_code", "n"]) == _rows(
        weblog.log_status_counts(spark, sf_small), ["response_code", "n"]
    )
    assert _rows(logs.current_daily_hosts(spark, s2), ["day", "hosts"]) == _rows(
        weblog.log_daily_hosts(spark, sf_small), ["day", "hosts"]
    )


def test_rating_stream_keeps_current_ratings_in_a_table(spark, sf_small, tmp_path):
    from tessera.sources.ratings import clean_ratings

    raw, state = spark.read.parquet(f"{sf_small}/ratings.parquet"), str(tmp_path / "state")
    for _ in range(2):
        rstream.film_stats_stream(spark, f"{sf_small}/ratings.parquet", state)
        kept = rstream.current_ratings(spark, state).read()
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, clean_ratings(raw).collect()))


def test_film_stats_stream_honours_rerating(spark, sf_medium):
    raw = spark.read.parquet(f"{sf_medium}/ratings.parquet")
    shuffled = raw.withColumn("__k", F.xxhash64("user_id", "film_id", "rated_at", "rating"))
    src = _stage(spark, shuffled.drop("__k").withColumn("__k", F.xxhash64("user_id", "film_id", "rated_at")), 4, "__k")
    state = tempfile.mkdtemp(prefix="tessera-stream-state-")
    spark_films = films.films(spark, sf_medium)
    # The staged files carry an extra ordering column the stream schema ignores.
    rstream.film_stats_stream(spark, src, state, max_files_per_trigger=1, once=True)
    _drop_last_commit(state)
    rstream.film_stats_stream(spark, src, state, max_files_per_trigger=1)
    got = {r.film_id: (r.n_ratings, r.mean_rating) for r in rstream.current_film_stats(spark, state, spark_films).collect()}
    want = {r.film_id: (r.n_ratings, r.mean_rating) for r in films.film_rating_stats(spark, sf_medium).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-12)


def test_registered_streams_equal_batch(spark, sf_small):
    assert _rows(streams.log_stream_status_counts(spark, sf_small), ["response_code", "n"]) == _rows(
        weblog.log_status_counts(spark, sf_small), ["response_code", "n"]
    )
    again = streams.log_stream_status_counts(spark, sf_small)
    assert _rows(again, ["response_code", "n"]) == _rows(weblog.log_status_counts(spark, sf_small), ["response_code", "n"])
    got = streams.access_log_stream_ingest(spark, sf_small)
    assert got.count() == weblog.requests(spark, sf_small).count()
    fs = {r.film_id: r.n_ratings for r in streams.film_stats_stream(spark, sf_small).collect()}
    assert fs == {r.film_id: r.n_ratings for r in films.film_rating_stats(spark, sf_small).collect()}


def test_a_growing_folder_is_read_once(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/access_log.parquet")
    folder = str(tmp_path / "access_log.parquet")
    lines.where("line_id % 2 = 0").write.parquet(folder)
    first = streams.access_log_stream_ingest(spark, str(tmp_path)).count()
    lines.where("line_id % 2 = 1").write.mode("append").parquet(folder)
    got = streams.access_log_stream_ingest(spark, str(tmp_path))
    want = weblog.requests(spark, sf_small)
    assert 0 < first < want.count() and _rows(got, ["line_id"]) == _rows(want, ["line_id"])
    assert len({f.rsplit("/", 2)[1] for f in got.inputFiles()}) > 1


def test_each_click_line_is_scored_once(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/click_log.parquet")
    grid = clicks.hashed_grid(clicks.parsed_clicks(spark, sf_small).good, grid=((1.0, 1e-6),), iters=5)
    clicks.save_model(spark, grid.weights[0], str(tmp_path / "model"))
    weights = clicks.load_model(spark, str(tmp_path / "model"))
    assert (weights == grid.weights[0]).all()
    src, state = _stage(spark, lines, 3, "line_id"), str(tmp_path / "state")
    score = lambda good: clicks.score_lines(good, weights)
    cstream.score_stream(spark, src, state, score, max_files_per_trigger=1, once=True)
    _drop_last_commit(state)
    cstream.score_stream(spark, src, state, score, max_files_per_trigger=1)
    parsed = clicks.parsed_clicks(spark, sf_small)
    cols = ["line_id", "label", "split", "probability"]
    assert _rows(cstream.scored_lines(spark, state), cols) == _rows(score(parsed.good), cols)
    assert _rows(cstream.quarantined_lines(spark, state), ["line_id", "line"]) == _rows(parsed.bad, ["line_id", "line"])
