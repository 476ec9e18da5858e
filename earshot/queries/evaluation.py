"""Queries that evaluate recommender quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import evaluation
from earshot.operators.als import als_fit
from earshot.operators.factors import als_recommend, als_recommend_new
from earshot.operators.genres import genre_agreement
from earshot.operators.knn import (
    knn_predict,
    knn_recommend,
    recommend_unplayed,
    top_neighbors,
)
from earshot.queries import inputs
from earshot.runtime import materialize


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kNN model's error metrics on the holdout set as a single row."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    predictions = knn_predict(train, top_neighbors(train), test.drop("rating"))
    return evaluation.holdout_rmse(predictions, test)


def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE for 10 to 120 neighbors, for tuning k."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    return evaluation.knn_sweep(train, top_neighbors(train), test)


def knn_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE and coverage for several minimum counts of co-rated tracks."""
    return evaluation.knn_support_sweep(
        *inputs.load_holdout_split(spark, data_dir), minimums=(5, 10, 20, 40)
    )


def knn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the kNN model and return the RMSE per fold."""
    return evaluation.knn_cross_validation(materialize(inputs.ratings(spark, data_dir)))


def knn_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kNN model's precision@5 and recall@5 per user on the holdout set."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    recommendations = knn_recommend(train, top_neighbors(train), exclude_seen=True)
    return evaluation.ranking_quality(recommendations, test)


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ALS model's precision@5 and recall@5 per user on the holdout set."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    return evaluation.ranking_quality(
        als_recommend_new(als_fit(train).model, train.cells), test
    )


def als_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-filled model's holdout error for two ranks and two regularization values."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    return evaluation.als_parameter_sweep(train, test, ranks=(5, 15), regs=(1e-5, 1e-3))


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of kNN, ALS and a user-mean baseline on the same holdout set."""
    return evaluation.compare_models(*inputs.load_holdout_split(spark, data_dir))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best linear blend of the kNN prediction and the saved model's score."""
    train, test = inputs.load_holdout_split(spark, data_dir)
    predictions = knn_predict(train, top_neighbors(train), test)
    return evaluation.fit_blend_weights(
        predictions, inputs.load_current_model(spark, data_dir)
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each track, its kNN recommendations and the users who rated it."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    return evaluation.catalog_coverage(
        knn_recommend(matrix, top_neighbors(matrix)), matrix.cells
    )


def next_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend tracks from plays before the last month, and flag those that were played later."""
    history, future = inputs.load_backtest_split(spark, data_dir)
    return evaluation.mark_played(recommend_unplayed(history, "track_key"), future)


def genre_agreement_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each kNN recommendation matches the user's top genre."""
    matrix = inputs.load_rating_matrix(spark, data_dir)
    recommendations = knn_recommend(matrix, top_neighbors(matrix))
    return genre_agreement(
        recommendations, matrix.cells, inputs.genres(spark, data_dir)
    )


def genre_agreement_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the saved model's top recommendation matches the user's top genre."""
    ratings = materialize(inputs.ratings(spark, data_dir))
    top_tracks = als_recommend(inputs.load_current_model(spark, data_dir), ratings)
    return genre_agreement(top_tracks, ratings, inputs.genres(spark, data_dir))
