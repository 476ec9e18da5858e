"""Queries that replay archived feeds through the streaming jobs and return the final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.factors import explode_vectors
from earshot.queries import inputs
from earshot.runtime import new_folder
from earshot.sources.datasets import read_table
from earshot.sources.lines import append_lines, read_line_stream
from earshot.sources.replay import split_into_batches, split_by_period
from earshot.streaming import plays, ratings, serving


def _read_batches(spark: SparkSession, data_dir: str, table: str) -> list[DataFrame]:
    return split_into_batches(read_table(spark, data_dir, table))


def stream_ingest_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as they arrive into a table of cleaned plays with song labels."""
    job = plays.PlayLogIngest(spark, new_folder(spark, "ingest"))
    for lines in _read_batches(spark, data_dir, "play_log_lines"):
        append_lines(lines, f"{job.output}/inbox")
        job.run(read_line_stream(spark, f"{job.output}/inbox"))
    return job.result()


def stream_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update play counts and ratings from the play stream."""
    job = plays.LiveRatings(spark, new_folder(spark, "live-ratings"))
    return job.backfill(_read_batches(spark, data_dir, "plays"))


def stream_dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play stream so that resubmitted plays don't inflate the counts."""
    job = plays.PlayDeduplicator(spark, new_folder(spark, "distinct-plays"))
    return job.backfill(_read_batches(spark, data_dir, "plays")).select(*plays.PLAY_KEY)


def stream_weekly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each week's ten most played tracks."""
    job = plays.WeeklyChart(spark, new_folder(spark, "weekly-chart"))
    return job.backfill(_read_batches(spark, data_dir, "plays"))


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's mean rating from the rating update stream."""
    job = ratings.LiveUserMeans(
        inputs.ratings(spark, data_dir), new_folder(spark, "live-means")
    )
    return job.backfill(_read_batches(spark, data_dir, "rating_updates"))


def stream_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in rating updates to refresh user factor vectors between training runs."""
    base_ratings = inputs.ratings(spark, data_dir)
    track_factors = inputs.load_current_model(spark, data_dir).tracks
    job = ratings.LiveUserVectors(
        base_ratings, track_factors, new_folder(spark, "live-vectors")
    )
    return explode_vectors(
        job.backfill(_read_batches(spark, data_dir, "rating_updates"))
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's daily RMSE on incoming ratings."""
    model = inputs.load_current_model(spark, data_dir)
    job = ratings.ModelErrorMonitor(model, new_folder(spark, "monitor"))
    return job.backfill(_read_batches(spark, data_dir, "rating_updates"))


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the user's top-scoring track from the saved model for each request."""
    model = inputs.load_current_model(spark, data_dir)
    base_ratings = inputs.ratings(spark, data_dir)
    job = serving.RequestServer(model, base_ratings, new_folder(spark, "answers"))
    return job.backfill(_read_batches(spark, data_dir, "rec_requests"))


def stream_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve five unrated tracks per request and flag those rated within a week as conversions."""
    model = inputs.load_current_model(spark, data_dir)
    base_ratings = inputs.ratings(spark, data_dir)
    feeds = [
        _read_batches(spark, data_dir, table)
        for table in ("rec_requests", "rating_updates")
    ]
    job = serving.ConversionTracker(model, base_ratings, new_folder(spark, "uptake"))
    return job.backfill(map(serving.merge_feeds, *feeds))


def stream_live_knn_recs(
    spark: SparkSession, data_dir: str, period: str = "week"
) -> DataFrame:
    """Serve five unrated tracks per request from incrementally updated kNN neighbourhoods.

    Both feeds are replayed in event-time order, one calendar ``period`` per batch. Each response
    reflects only the updates made before the start of its request's period.
    """
    feeds = [
        read_table(spark, data_dir, table)
        for table in ("rec_requests", "rating_updates")
    ]
    events = serving.merge_feeds(*feeds)
    event_time = F.coalesce("requested_at", "updated_at")
    job = serving.LiveNeighborServer(
        inputs.ratings(spark, data_dir), new_folder(spark, "live-knn")
    )
    return job.backfill(split_by_period(events, event_time, period))
