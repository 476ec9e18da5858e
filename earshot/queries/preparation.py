"""Queries that clean raw play logs and derive ratings from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import plays, repair
from earshot.plans import ingest, refresh
from earshot.plans.stores import IdDictionaries
from earshot.queries import inputs
from earshot.runtime import materialize, new_folder
from earshot.sources.datasets import read_table
from earshot.sources.play_log import parse_play_lines
from earshot.sources.ratings_file import read_exported_ratings
from earshot.sources.versions import publish


def load_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into a table, quarantining malformed lines."""
    log_files = inputs.restore_log_files(spark, data_dir)
    return ingest.load_play_log(spark, log_files, new_folder(spark, "plays"))


def play_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's lines by outcome: kept, or the validation rule that rejected them."""
    return plays.quality_report(
        parse_play_lines(read_table(spark, data_dir, "play_log_lines"))
    )


def prepare_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log files to a ratings file and return its rows."""
    log_files = inputs.restore_log_files(spark, data_dir)
    report = ingest.prepare_ratings_job(spark, log_files, new_folder(spark, "prepared"))
    return read_exported_ratings(spark, report.ratings_folder)


def recover_track_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing track keys by name, publish the repaired plays and return the key mapping."""
    play_log = read_table(spark, data_dir, "plays")
    recovered_keys = materialize(repair.recovered_keys(play_log))
    publish(
        repair.fill_missing_keys(play_log, recovered_keys),
        new_folder(spark, "repaired-plays"),
    )
    return recovered_keys


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plays missing a user key, track key, artist name or track name; leave names as is."""
    return plays.drop_incomplete(read_table(spark, data_dir, "plays"))


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete plays with ASCII-only names and a song label."""
    return plays.clean_plays(read_table(spark, data_dir, "plays"))


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per user, track and song label."""
    return plays.play_counts(clean_plays(spark, data_dir))


def bin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin play counts into 1-5 ratings, keeping the original log keys."""
    return plays.bin_play_counts(materialize(play_counts(spark, data_dir)))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dictionaries that map user and track keys to contiguous ids."""
    keys = plays.distinct_keys(clean_plays(spark, data_dir))
    return publish(plays.encode_ids(keys), new_folder(spark, "ids"))


def extend_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to keys first seen in the last month, preserving all existing ids."""
    play_log = read_table(spark, data_dir, "plays")
    is_recent = f"played_at >= {inputs.BACKTEST_START}"
    dictionaries = IdDictionaries(spark, new_folder(spark, "ids"))
    dictionaries.extend(play_log.where(f"played_at IS NULL OR NOT {is_recent}"))
    last_load_no = dictionaries.extend(play_log.where(is_recent))
    entries = dictionaries.table.read()
    return entries.selectExpr(
        "kind", "raw_key", "id", f"load_no = {last_load_no} AS is_new"
    )


def ratings_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 1-5 ratings with numeric ids from the full plays table and publish them."""
    prepared = plays.prepare_ratings(read_table(spark, data_dir, "plays"))
    return publish(prepared.rated, new_folder(spark, "ratings"))


def refresh_ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays incrementally by month and return the ratings inserted or updated each month."""
    play_log = read_table(spark, data_dir, "plays")
    return refresh.refresh_ratings_by_month(
        play_log, new_folder(spark, "monthly-ratings")
    )
