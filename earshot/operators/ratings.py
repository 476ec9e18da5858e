"""Clean, profile and split the ratings table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.hashing import DEFAULT_SEED, seeded_bucket
from earshot.functions.scores import RATING_BINS
from earshot.operators.plays import bin_play_counts
from earshot.operators.skew import attach, skew_safe_semi_join
from earshot.sources.partitions import LookupTable

RATING_KEY = ["user_id", "track_id"]

# Minimum rating for a track to count as seen by a user.
SEEN_THRESHOLD = 0.5


def is_valid_rating() -> Column:
    """Return a predicate that checks a rating or update has a non-null user, track and rating."""
    return F.expr("user_id IS NOT NULL AND track_id IS NOT NULL AND rating IS NOT NULL")


def dedupe_ratings(raw_ratings: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Return the latest valid rating per user and track, with the valid row count as ``n_rows``."""
    return (
        raw_ratings.where(is_valid_rating())
        .groupBy(*RATING_KEY)
        .agg(
            F.expr(f"max_by(rating, {order_by}) AS rating"),
            F.expr(f"max({order_by}) AS {order_by}"),
            F.expr("count(*) AS n_rows"),
        )
    )


def current_ratings(raw_ratings: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Return the deduplicated ratings used for training: one ``rating`` per user and track."""
    return dedupe_ratings(raw_ratings, order_by).select(*RATING_KEY, "rating")


def range_partition_ratings(
    raw_ratings: DataFrame, order_by: str = "row_id"
) -> DataFrame:
    """Return `current_ratings`, range-partitioned by user and track.

    A user's history is split only at partition boundaries, so it can be aggregated or packed
    map-side before any shuffle. Hash partitioning would fragment each history further as tasks are
    added, making those shuffles grow faster than the input.
    """
    return current_ratings(
        raw_ratings.where(is_valid_rating()).repartitionByRange(*RATING_KEY), order_by
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per user and track, breaking ties by highest ``update_id``."""
    latest = F.max(F.struct("updated_at", "update_id", "rating")).alias("latest")
    return (
        updates.where(is_valid_rating())
        .groupBy(*RATING_KEY)
        .agg(latest)
        .select(*RATING_KEY, "latest.*")
    )


def apply_updates(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the ratings."""
    latest = latest_updates(updates).selectExpr(*RATING_KEY, "rating AS _updated")
    return ratings.join(latest, RATING_KEY, "full").selectExpr(
        *RATING_KEY, "coalesce(_updated, rating) AS rating"
    )


class Split(NamedTuple):
    """Training ratings and held-out test ratings."""

    train: DataFrame
    test: DataFrame


def split_ratings(
    ratings: DataFrame,
    weights: tuple[int, int] = (7, 3),
    seed: int | str = DEFAULT_SEED,
) -> Split:
    """Split ratings into train and test by ``weights``, using a seeded hash of the rating key."""
    is_training = seeded_bucket(sum(weights), seed, *RATING_KEY) < weights[0]
    return Split(ratings.where(is_training), ratings.where(~is_training))


def filter_by_users(
    source: DataFrame | LookupTable, users: DataFrame | Iterable[int] | None
) -> DataFrame:
    """Filter rows to ``users``: a DataFrame with ``user_id``, an iterable of ids, or None for all.

    For a `LookupTable` partitioned by user, only the matching partitions are read.
    """
    if isinstance(source, LookupTable):
        return source.read() if users is None else source.look_up(users)
    if users is None:
        return source
    if isinstance(users, DataFrame):
        return skew_safe_semi_join(source, users.select("user_id"))
    return source.where(F.col("user_id").isin(list(users)))


def seen_tracks(ratings: DataFrame) -> DataFrame:
    """Return the user-track pairs rated at least `SEEN_THRESHOLD`."""
    return ratings.where(F.col("rating") >= SEEN_THRESHOLD).select(*RATING_KEY)


def rating_grid(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``rating`` (0 if unrated) and ``seen`` flag for the given user-track ``pairs``.

    The dense rating matrix is never materialized. Training and scoring use only the rated entries.
    """
    joined = pairs.select(*RATING_KEY).join(
        ratings.select(*RATING_KEY, "rating"), RATING_KEY, "left"
    )
    rating = F.expr("coalesce(double(rating), 0D)")
    return joined.select(
        *RATING_KEY, rating.alias("rating"), (rating >= SEEN_THRESHOLD).alias("seen")
    )


def track_catalog(raw_ratings: DataFrame) -> DataFrame:
    """Return each track's first and last non-null label, and its distinct label and user counts."""
    valid_ratings = raw_ratings.where(is_valid_rating())
    name_variants = valid_ratings.groupBy("track_id", "song").agg(
        F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row")
    )
    labels = name_variants.groupBy("track_id").agg(
        F.expr("min_by(song, first_row) FILTER (WHERE song IS NOT NULL) AS first_song"),
        F.expr("max_by(song, last_row) FILTER (WHERE song IS NOT NULL) AS last_song"),
        F.count("song").alias("n_labels"),
    )
    return labels.join(
        audiences(valid_ratings.select(*RATING_KEY).distinct()), "track_id"
    )


def track_names(
    raw_ratings: DataFrame, keep: Literal["first", "last"], order_by: str = "row_id"
) -> DataFrame:
    """Return the ``song`` from each track's first or last valid row."""
    agg_func = {"first": "min", "last": "max"}[keep]
    # Aggregating a string forces a sort, so first hash-aggregate to one row per name variant.
    name_variants = (
        raw_ratings.where(is_valid_rating())
        .groupBy("track_id", "song")
        .agg(F.expr(f"{agg_func}({order_by}) AS position"))
    )
    return name_variants.groupBy("track_id").agg(
        F.expr(f"{agg_func}_by(song, position) AS song")
    )


def first_and_last_names(raw_ratings: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Compute both `track_names` results in one pass, as the columns ``first`` and ``last``."""
    name_variants = (
        raw_ratings.where(is_valid_rating())
        .groupBy("track_id", "song")
        .agg(F.min(order_by).alias("earliest"), F.max(order_by).alias("latest"))
    )
    return name_variants.groupBy("track_id").agg(
        F.min_by("song", "earliest").alias("first"),
        F.max_by("song", "latest").alias("last"),
    )


def attach_names(recommendations: DataFrame, names: DataFrame) -> DataFrame:
    """Left join the track names, placing ``song`` after ``track_id``. Unmatched tracks get null."""
    columns = list(recommendations.columns)
    columns.insert(columns.index("track_id") + 1, "song")
    return attach(recommendations, names, "track_id", "left").select(*columns)


def audiences(ratings: DataFrame) -> DataFrame:
    """Count the users who rated each track, as ``n_users``."""
    return ratings.groupBy("track_id").agg(F.count("*").alias("n_users"))


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user."""
    return ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS mean_rating")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into parallel arrays sorted by track, with their count and mean.

    Row size grows with the user's history, so this is for export only. No model depends on it.
    """
    histories = ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("sort_array(collect_list(struct(track_id, rating))) AS history"),
    )
    array_cols = {
        "track_ids": F.col("history.track_id"),
        "ratings": F.col("history.rating"),
    }
    return histories.withColumns(array_cols).drop("history")


def dataset_stats(raw_ratings: DataFrame) -> DataFrame:
    """Return one row with the exact size and density of the rating matrix, from a single scan."""
    key_cols = [
        F.when(is_valid_rating(), F.col(name)).alias(name) for name in RATING_KEY
    ]
    totals = raw_ratings.select(*key_cols).selectExpr(
        "count(*) AS n_rows",
        "count(user_id) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT track_id) AS n_tracks",
        "count(DISTINCT user_id, track_id) AS n_cells",
    )
    return totals.withColumn(
        "density", F.expr("try_divide(n_cells, double(n_users) * n_tracks)")
    )


def audit_ratings(raw_ratings: DataFrame, bins: int = RATING_BINS) -> DataFrame:
    """Run data quality checks on the ratings and return one row per input row and ``problem``.

    Rows flagged ``missing_field`` skip the remaining checks. Other rows can be ``out_of_range``,
    ``superseded`` by a later row, or a ``count_mismatch`` if binning the user's play counts
    gives a different rating.
    """
    # Stored play counts may be very large, so cast to decimal to avoid overflow while binning.
    valid_ratings = raw_ratings.where(is_valid_rating()).selectExpr(
        "row_id",
        *RATING_KEY,
        "rating",
        "cast(play_count AS decimal(20, 0)) AS play_count",
    )
    duplicates = (
        dedupe_ratings(raw_ratings)
        .where("n_rows > 1")
        .selectExpr(*RATING_KEY, "row_id AS last_row")
    )
    enriched = attach(
        bin_play_counts(valid_ratings, "user_id", bins, "expected"),
        duplicates,
        RATING_KEY,
        "left",
    )
    checks = {
        "out_of_range": f"rating NOT BETWEEN 1 AND {bins}",
        "superseded": "row_id < last_row",
        "count_mismatch": "play_count IS NOT NULL AND rating != expected",
    }
    failed_checks = F.array(
        *[F.when(F.expr(condition), name) for name, condition in checks.items()]
    )
    check_results = enriched.select(
        "row_id", F.explode(failed_checks).alias("problem"), *RATING_KEY, "rating"
    )
    incomplete_rows = raw_ratings.where(~is_valid_rating()).selectExpr(
        "row_id", "'missing_field' AS problem", *RATING_KEY, "rating"
    )
    return check_results.where("problem IS NOT NULL").unionByName(incomplete_rows)
