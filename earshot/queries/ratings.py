"""Queries that load, validate, profile and maintain the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import ratings
from earshot.plans import ingest, pruning, refresh
from earshot.queries import inputs
from earshot.runtime import run_in_parallel, new_folder
from earshot.sources.datasets import read_table
from earshot.sources.ratings_file import (
    to_csv_lines,
    read_exported_ratings,
    write_ratings,
)
from earshot.sources.replay import split_into_batches
from earshot.sources.versions import publish


def load_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings file into a typed table, quarantining invalid lines."""
    ratings_files = inputs.restore_ratings_files(spark, data_dir)
    return ingest.load_ratings_file(spark, ratings_files, new_folder(spark, "ratings"))


def export_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings table to a ratings file and return the CSV records read back from it."""
    export_dir = write_ratings(
        read_table(spark, data_dir, "ratings"), new_folder(spark, "export")
    )
    return to_csv_lines(read_exported_ratings(spark, export_dir))


def prune_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the k-core, in which every user and track has at least ten ratings."""
    source_path = f"{data_dir}/ratings.parquet"
    return pruning.prune_ratings_job(spark, source_path, new_folder(spark, "core"))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-training data quality checks on the ratings table and publish all issues found."""
    issues = ratings.audit_ratings(read_table(spark, data_dir, "ratings"))
    return publish(issues, new_folder(spark, "findings"))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and track, keeping the latest row."""
    return ratings.dedupe_ratings(read_table(spark, data_dir, "ratings"))


def track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first and last song label and its distinct user count."""
    return ratings.track_catalog(read_table(spark, data_dir, "ratings"))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and density of the rating matrix."""
    return ratings.dataset_stats(read_table(spark, data_dir, "ratings"))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean rating."""
    return ratings.user_means(inputs.ratings(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rating history into array columns."""
    return ratings.user_profiles(inputs.ratings(spark, data_dir))


def rating_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rating (0 if absent) and ``seen`` flag for each updated user-track pair."""
    latest_updates = ratings.latest_updates(inputs.updates(spark, data_dir))
    return ratings.rating_grid(inputs.ratings(spark, data_dir), latest_updates)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training and test sets and return their union with a ``subset`` column."""
    train, test = inputs.split(spark, data_dir)
    output_dir = new_folder(spark, "split")

    def publish_subset(df: DataFrame, subset: str) -> DataFrame:
        return publish(df, f"{output_dir}/{subset}").withColumn("subset", F.lit(subset))

    train, test = run_in_parallel(
        spark,
        lambda: publish_subset(train, "train"),
        lambda: publish_subset(test, "test"),
    )
    return train.union(test)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the stored ratings in batches, keeping the latest rating."""
    batches = split_into_batches(inputs.updates(spark, data_dir))
    base_ratings = inputs.ratings(spark, data_dir)
    return refresh.upsert_ratings(base_ratings, batches, new_folder(spark, "upsert"))
