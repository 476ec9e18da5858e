"""Exploratory queries on the data's size, skew, structure and user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import segments, sessions, sketches
from earshot.operators.knn import top_neighbors
from earshot.operators.spectrum import singular_values
from earshot.plans.training import tag_tracks
from earshot.queries import inputs
from earshot.runtime import new_folder
from earshot.sources.datasets import read_table
from earshot.sources.versions import publish


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, tracks and their pairs per month and overall, to size a training run."""
    return sketches.approx_dataset_stats(read_table(spark, data_dir, "plays"))


def approx_track_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's play count and approximate distinct user count."""
    return sketches.approx_track_audience(read_table(spark, data_dir, "plays"))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of play counts, user history lengths and users per track."""
    return sketches.approx_skew_quantiles(read_table(spark, data_dir, "plays"))


def session_next_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the listening sessions, and return the five most common next tracks for each track."""
    sessionized = sessions.sessionize(read_table(spark, data_dir, "plays"))
    publish(sessionized.sessions, new_folder(spark, "sessions"))
    return sessions.top_next_tracks(sessionized.transitions)


def rating_matrix_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix's top 15 singular values, showing what each extra factor could explain."""
    return singular_values(inputs.load_rating_matrix(spark, data_dir))


def neighbor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the mutual top-10 neighbor graph."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    return segments.assign_communities(
        matrix.cells, segments.mutual_neighbor_edges(top_neighbors(matrix, k=10))
    )


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of ten clusters by factor vector, and save the centroids."""
    model = inputs.load_current_model(spark, data_dir)
    assignments, centroids = segments.cluster_users(model.users, model.rank)
    publish(centroids, new_folder(spark, "cluster-centres"))
    return assignments


def infer_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each untagged or holdout track from its nearest track vectors."""
    vectors = inputs.load_current_model(spark, data_dir).tracks
    genres = inputs.genres(spark, data_dir)
    return tag_tracks(vectors, genres, new_folder(spark, "genres"))
