"""Popularity-based recommendations for cold-start users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.knn import NUM_RECOMMENDATIONS
from earshot.operators.numbering import number_rows
from earshot.operators.ranking import first_n
from earshot.operators.ratings import RATING_KEY, audiences, filter_by_users
from earshot.operators.similarity import MIN_COMMON
from earshot.runtime import materialize

# The popularity ranking is scanned in pages of this size, so that long scans spread across tasks.
_PAGE_SIZE = 4096


def find_cold_start_users(
    ratings: DataFrame, requests: DataFrame, min_ratings: int = MIN_COMMON
) -> DataFrame:
    """Return the users in ``ratings`` or ``requests`` with fewer than ``min_ratings`` ratings."""
    request_users = requests.where("user_id IS NOT NULL").selectExpr(
        "user_id", "0 AS rated"
    )
    activity = ratings.selectExpr("user_id", "1 AS rated").union(request_users)
    rating_counts = activity.groupBy("user_id").agg(F.sum("rated").alias("n_ratings"))
    return rating_counts.where(f"n_ratings < {min_ratings}").select("user_id")


def popular_fallback(
    ratings: DataFrame,
    requests: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    min_ratings: int = MIN_COMMON,
) -> DataFrame:
    """Recommend to each cold-start user the ``n`` most popular tracks that they have not rated.

    A cold-start user has rated at most ``min_ratings - 1`` tracks, so only the top
    ``n + min_ratings - 1`` tracks are needed as candidates.
    """
    by_popularity = F.desc("n_users"), "track_id"
    top_tracks = audiences(ratings).orderBy(*by_popularity).limit(n + min_ratings - 1)
    track_array = top_tracks.agg(
        F.collect_list(F.struct("track_id", "n_users"))
    ).scalar()
    candidates = find_cold_start_users(ratings, requests, min_ratings).withColumn(
        "chart", track_array
    )
    unrated = candidates.selectExpr("user_id", "inline(chart)").join(
        ratings.join(F.broadcast(top_tracks), "track_id", "left_semi"),
        RATING_KEY,
        "left_anti",
    )
    recommendations = first_n(unrated, "user_id", n, *by_popularity)
    return recommendations.select("user_id", "rank", "track_id", "n_users")


def chart(ratings: DataFrame) -> DataFrame:
    """Rank all rated tracks by descending ``n_users``, with the zero-based rank in ``place``."""
    with_sort_key = audiences(ratings).withColumn("fewer", -F.col("n_users"))
    ranked = number_rows(
        with_sort_key, ["fewer", "track_id"], "place", store=materialize
    )
    return materialize(ranked.drop("fewer"))


def most_popular_unrated(
    ratings: DataFrame,
    ranked_tracks: DataFrame,
    users: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's top ``n`` unrated tracks from a `chart`, for any history length.

    A user with ``m`` ratings needs only the top ``m + n`` tracks as candidates, so the cost is
    proportional to reading their ratings.
    """
    rated = filter_by_users(ratings, users).select(*RATING_KEY)
    rating_counts = users.join(
        rated.groupBy("user_id").count(), "user_id", "left"
    ).fillna(0)
    max_rank = f"count + {n - 1}"
    pages = rating_counts.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_PAGE_SIZE})) AS start"
    )
    candidates = pages.repartition("user_id", "start").selectExpr(
        "user_id",
        f"explode(sequence(start, least(start + {_PAGE_SIZE - 1}, {max_rank}))) AS place",
    )
    unrated = candidates.join(ranked_tracks, "place").join(
        rated, RATING_KEY, "left_anti"
    )
    return first_n(unrated, "user_id", n, "place").select(
        "user_id", "rank", "track_id", "n_users"
    )
