"""Streaming jobs over the log and rating tables, run to the end of the
available input and read back from their outputs.

The state folder is named by the job and its input, so running a job again
resumes from its saved progress: of a folder that has grown only the new files are
read. A table in a single file can only be replaced, and is then a new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import clicks, films, weblog
from tessera.session import job_folder
from tessera.sources.ratings import ingest_films
from tessera.sources.tables import read_table, table_path
from tessera.streaming import access_log as logs
from tessera.streaming import clicks as cstream
from tessera.streaming import ratings as rstream
from tessera.streaming.files import _fs_path


def _state_for(spark: SparkSession, job: str, source: str) -> str:
    fs, hpath = _fs_path(spark, source)
    st = fs.getFileStatus(hpath)
    return job_folder(spark, job, key=source if st.isDirectory() else f"{source}|{st.getLen()}|{st.getModificationTime()}")


def access_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table built by the streaming ingest of ``access_log``."""
    source = table_path(data_dir, "access_log")
    state = _state_for(spark, "access_log_stream_ingest", source)
    logs.ingest_stream(spark, source, state)
    return logs.ingested_requests(spark, state)


def log_stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "access_log")
    state = _state_for(spark, "log_stream_status_counts", source)
    logs.status_counts_stream(spark, source, state)
    return logs.current_status_counts(spark, state)


def log_stream_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "access_log")
    state = _state_for(spark, "log_stream_daily_hosts", source)
    logs.daily_hosts_stream(spark, source, state)
    return logs.current_daily_hosts(spark, state)


def film_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "ratings")
    state = _state_for(spark, "current_ratings_stream", source)
    rstream.film_stats_stream(spark, source, state)
    return rstream.current_film_stats(spark, state, ingest_films(read_table(spark, data_dir, "films")))


def click_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the click log as a stream with the best hashed model. The first run fits and
    saves the model; later ones load it and score only what is new."""
    source = table_path(data_dir, "click_log")
    state = _state_for(spark, "click_score_stream", source)
    fs, model = _fs_path(spark, f"{state}/model/_SUCCESS")
    if not fs.exists(model):
        grid = clicks.hashed_grid(clicks.parsed_clicks(spark, data_dir).good)
        clicks.save_model(spark, grid.weights[grid.best], f"{state}/model")
    weights = clicks.load_model(spark, f"{state}/model")
    cstream.score_stream(spark, source, state, lambda good: clicks.score_lines(good, weights))
    return cstream.scored_lines(spark, state)


# DuckDB statements: each stream ends equal to its batch counterpart.
ACCESS_LOG_STREAM_INGEST_SQL = weblog.ACCESS_LOG_INGEST_SQL
LOG_STREAM_STATUS_COUNTS_SQL = weblog.LOG_STATUS_COUNTS_SQL
LOG_STREAM_DAILY_HOSTS_SQL = weblog.LOG_DAILY_HOSTS_SQL
FILM_STATS_STREAM_SQL = films.FILM_RATING_STATS_SQL
