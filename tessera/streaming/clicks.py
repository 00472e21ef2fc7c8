"""Scoring of click lines as they arrive, with a saved model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.clicks import parse_click_lines
from tessera.streaming.access_log import LINES_SCHEMA
from tessera.streaming.files import read_appended, run_to_end, stream_source, write_version

SCORED_SCHEMA = "line_id bigint, label double, split string, probability double"


def score_stream(
    spark: SparkSession, source: str, state_dir: str, score: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None, once: bool = False
) -> None:
    """Write the scores of good lines to ``state_dir/scores`` and bad lines to ``state_dir/quarantine``.
    A batch repeated after a stop replaces its own output, so each line is scored once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch)
        write_version(score(parsed.good), f"{state_dir}/scores", batch_id)
        write_version(parsed.bad, f"{state_dir}/quarantine", batch_id)

    run_to_end(stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger), write, f"{state_dir}/checkpoint", once=once)


def scored_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_appended(spark, f"{state_dir}/scores", SCORED_SCHEMA)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_appended(spark, f"{state_dir}/quarantine", LINES_SCHEMA)
