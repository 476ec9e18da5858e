"""Jobs that ingest raw files and convert play logs into a ratings file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.plays import prepare_ratings
from earshot.runtime import run_in_parallel, materialize
from earshot.sources import filesystem
from earshot.sources.lines import read_lines
from earshot.sources.play_log import (
    parse_play_lines,
    read_play_log,
    select_well_formed_plays,
)
from earshot.sources.ratings_file import HEADER, parse_rating_lines, write_ratings
from earshot.sources.versions import (
    get_latest_version_dir,
    publish,
    publish_record,
    read_record,
)

log = logging.getLogger(__name__)


def _write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, table: str, output: str
) -> DataFrame:
    published_df, _ = run_in_parallel(
        valid_df.sparkSession,
        lambda: publish(valid_df, f"{output}/{table}"),
        lambda: publish(rejected_df.select("line"), f"{output}/quarantine"),
    )
    return published_df


def load_play_log(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Load log files into ``<output>/plays``; malformed lines go to ``<output>/quarantine``."""
    parsed = parse_play_lines(read_lines(spark, log_path))
    return _write_with_quarantine(
        select_well_formed_plays(parsed),
        parsed.where("NOT well_formed"),
        "plays",
        output,
    )


def load_ratings_file(spark: SparkSession, ratings_path: str, output: str) -> DataFrame:
    """Load a ratings file into ``<output>/ratings``.

    Headers are dropped, and other invalid lines go to ``<output>/quarantine``.
    """
    parsed = parse_rating_lines(
        read_lines(spark, get_latest_version_dir(spark, ratings_path))
    )
    # Materialize so that both outputs share one parse. Only rejected lines need their raw text.
    parsed = materialize(parsed.withColumn("line", F.expr("IF(valid, NULL, line)")))
    valid_df = parsed.where("valid").drop("line", "valid")
    return _write_with_quarantine(
        valid_df, parsed.where(F.col("line") != HEADER), "ratings", output
    )


class PreparationReport(NamedTuple):
    """Input fingerprint, row count and output paths of a completed preparation job."""

    source: str
    n_rows: int
    ratings_folder: str
    ids_folder: str


def prepare_ratings_job(
    spark: SparkSession, log_path: str, output: str
) -> PreparationReport:
    """Convert play logs into the ratings file ``<output>/ratings``, replacing any previous one.

    The id mappings are written to ``<output>/ids``. The report is published last, at
    ``<output>/report``, and serves as the job's completion marker.
    """
    fingerprint = filesystem.compute_fingerprint(spark, log_path)
    ratings, id_mappings = prepare_ratings(read_play_log(spark, log_path))
    ratings_folder, n_rows, _ = run_in_parallel(
        spark,
        lambda: write_ratings(ratings, f"{output}/ratings"),
        ratings.count,
        lambda: publish(id_mappings, f"{output}/ids"),
    )
    report = PreparationReport(
        fingerprint,
        n_rows,
        ratings_folder,
        get_latest_version_dir(spark, f"{output}/ids"),
    )
    publish_record(spark, f"{output}/report", report._asdict())
    log.info("Wrote %d ratings to %s", n_rows, ratings_folder)
    return report


def prepare_if_stale(
    spark: SparkSession, log_path: str, output: str
) -> PreparationReport:
    """Run `prepare_ratings_job` unless it has already completed for the same input fingerprint."""
    report = read_record(spark, f"{output}/report")
    if report and report["source"] == filesystem.compute_fingerprint(spark, log_path):
        log.info("The ratings at %s are up to date", report["ratings_folder"])
        return PreparationReport(**report)
    return prepare_ratings_job(spark, log_path, output)
