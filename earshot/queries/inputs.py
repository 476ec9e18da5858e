"""Loaders for the cleaned input tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.factors import FactorModel
from earshot.operators.genres import clean_genres
from earshot.operators.matrix import SparseMatrix
from earshot.operators.ratings import (
    Split,
    current_ratings,
    range_partition_ratings,
    split_ratings,
)
from earshot.runtime import materialize
from earshot.sources.datasets import read_table
from earshot.sources.replay import restore_lines

# Backtests train on plays before this timestamp and are evaluated on plays at or after it.
BACKTEST_START = "TIMESTAMP_NTZ '2024-06-01 00:00:00'"


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current rating for each user and track."""
    return current_ratings(read_table(spark, data_dir, "ratings"))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed of new and changed ratings."""
    return read_table(spark, data_dir, "rating_updates")


def load_rating_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    """Load all current ratings as a sparse matrix."""
    return SparseMatrix.of(
        range_partition_ratings(read_table(spark, data_dir, "ratings"))
    )


def split(spark: SparkSession, data_dir: str) -> Split:
    """Split the current ratings 70/30 into training and test sets."""
    return split_ratings(materialize(ratings(spark, data_dir)))


def load_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[SparseMatrix, DataFrame]:
    """Return the training ratings as a sparse matrix, and the materialized test ratings."""
    train, test = split_ratings(read_table(spark, data_dir, "ratings"))
    return SparseMatrix.of(range_partition_ratings(train)), materialize(
        range_partition_ratings(test)
    )


def load_current_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model currently in production."""
    return FactorModel.from_tables(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "track_factors"),
    )


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalized, deduplicated genres of each track."""
    return clean_genres(read_table(spark, data_dir, "track_genres"))


def load_backtest_split(spark: SparkSession, data_dir: str) -> Split:
    """Split the plays at `BACKTEST_START`, dropping those without a timestamp."""
    plays = read_table(spark, data_dir, "plays")
    return Split(
        plays.where(f"played_at < {BACKTEST_START}"),
        plays.where(f"played_at >= {BACKTEST_START}"),
    )


def restore_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived play log lines to text files and return their directory."""
    return restore_lines(read_table(spark, data_dir, "play_log_lines"))


def restore_ratings_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived ratings file lines to text files and return their directory."""
    return restore_lines(read_table(spark, data_dir, "rating_lines").orderBy("line_no"))
