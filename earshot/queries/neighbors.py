"""Queries for the k-nearest-neighbour (kNN) recommender and its individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import knn, popularity, similarity
from earshot.operators.factors import rerank
from earshot.operators.rating_index import RatingIndex
from earshot.operators.ratings import apply_updates, attach_names, track_names
from earshot.plans import recommend, refresh
from earshot.plans.lists import publish_user_recommendations
from earshot.queries import inputs
from earshot.runtime import materialize, new_folder
from earshot.sources.datasets import read_table
from earshot.sources.versions import publish

HYBRID_CANDIDATES = 50

_RECOMMENDATION_COLUMNS = ["user_id", "rank", "track_id", "score"]


def knn_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the kNN job on the ratings file and return five tracks per user, with track names."""
    ratings_files = inputs.restore_ratings_files(spark, data_dir)
    return recommend.knn_recommend_job(spark, ratings_files, new_folder(spark, "knn"))


def play_log_to_knn_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five kNN recommendations per user from the raw logs, using the original log keys."""
    log_files = inputs.restore_log_files(spark, data_dir)
    return recommend.recommend_from_play_log(
        spark, log_files, new_folder(spark, "log-to-knn"), "knn"
    )


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both users' ratings of each co-rated track for every candidate neighbour pair."""
    return similarity.co_ratings(inputs.load_rating_matrix(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity over co-rated tracks for user pairs that share at least ten."""
    return similarity.similar_pairs(inputs.load_rating_matrix(spark, data_dir))


def similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric user similarity graph, before top-k neighbour selection."""
    return similarity.symmetrize(user_similarity(spark, data_dir))


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish each user's 200 nearest neighbours."""
    neighbors = knn.top_neighbors(inputs.load_rating_matrix(spark, data_dir))
    return publish(neighbors, new_folder(spark, "neighbors"))


def approx_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours without enumerating all raters of popular tracks."""
    return knn.approx_neighbors(inputs.load_rating_matrix(spark, data_dir)).drop("rank")


def track_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's 20 most similar tracks, based on users who rated both."""
    return knn.track_neighbors(inputs.load_rating_matrix(spark, data_dir))


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out rating from the user's neighbours."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    return knn.knn_predict(train, knn.top_neighbors(train), test)


def knn_recommend_two_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tracks per user from their two nearest neighbours in the training set."""
    train, _ = inputs.load_holdout_split(spark, data_dir)
    return knn.knn_recommend(train, knn.top_neighbors(train, k=2)).select(
        *_RECOMMENDATION_COLUMNS
    )


def knn_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated tracks per user, with the supporting neighbour statistics."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    return knn.knn_recommend(matrix, knn.top_neighbors(matrix), exclude_seen=True).drop(
        "seen"
    )


def knn_recommend_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tracks, with track names, for each user in ``rec_requests``."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    requesting_users = (
        read_table(spark, data_dir, "rec_requests").select("user_id").distinct()
    )
    recommendations = knn.knn_recommend(
        matrix, knn.top_neighbors(matrix, only=requesting_users)
    ).select(*_RECOMMENDATION_COLUMNS)
    labelled_ratings = read_table(spark, data_dir, "ratings").where("song IS NOT NULL")
    return attach_names(recommendations, track_names(labelled_ratings, "last"))


def knn_recommend_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated tracks per requesting user from stored ratings plus later updates."""
    ratings = materialize(inputs.ratings(spark, data_dir))
    base_index = RatingIndex.write(ratings, new_folder(spark, "rating-index"))
    updated_index = base_index.after(inputs.updates(spark, data_dir))
    matrix, neighbors = updated_index.neighborhoods(
        read_table(spark, data_dir, "rec_requests")
    )
    return knn.knn_recommend(matrix, neighbors, exclude_seen=True).drop("seen")


def item_knn_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated tracks per user with item-based kNN."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    return knn.item_knn_recommend(matrix, knn.track_neighbors(matrix))


def artist_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed artists per user, based on the plays of similar users."""
    return knn.recommend_unplayed(read_table(spark, data_dir, "plays"), "artist_key")


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank 50 unrated kNN candidates per user with the saved factor model; keep the top five."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    neighbors = knn.top_neighbors(matrix)
    candidates = knn.knn_recommend(
        matrix, neighbors, HYBRID_CANDIDATES, exclude_seen=True
    )
    return rerank(
        candidates.select(*_RECOMMENDATION_COLUMNS),
        inputs.load_current_model(spark, data_dir),
    )


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most-rated tracks to cold-start users with too few ratings for kNN."""
    requests = read_table(spark, data_dir, "rec_requests")
    return popularity.popular_fallback(inputs.ratings(spark, data_dir), requests)


def publish_listener_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five unrated tracks per user, with names, falling back from kNN to ALS to popularity."""
    ratings, requests = (
        read_table(spark, data_dir, name) for name in ("ratings", "rec_requests")
    )
    model = inputs.load_current_model(spark, data_dir)
    return publish_user_recommendations(
        ratings, requests, model, new_folder(spark, "lists")
    ).read()


def refresh_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update feed to the stored user similarities and return the affected pairs."""
    ratings = inputs.ratings(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    return refresh.refresh_user_similarity(
        ratings, updates, new_folder(spark, "similarity")
    )


def publish_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh recommendations from the update feed; return added, removed and reranked tracks."""
    ratings = inputs.ratings(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    published_lists = refresh.PublishedLists(spark, new_folder(spark, "lists"))
    published_lists.refresh(ratings, step=0)
    changes = published_lists.refresh(apply_updates(ratings, updates), step=1)
    return changes.withColumnRenamed("rank", "new_rank")
