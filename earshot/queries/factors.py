"""Queries that train matrix factorization models or use the saved production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import als, factors
from earshot.operators.ratings import (
    apply_updates,
    attach_names,
    filter_by_users,
    is_valid_rating,
    range_partition_ratings,
    track_names,
)
from earshot.operators.search import TARGET_RECALL, approx_cosine_neighbors
from earshot.plans import answering, recommend, release, training
from earshot.queries import inputs
from earshot.runtime import materialize, new_folder
from earshot.sources.datasets import read_table
from earshot.sources.models import load_model, save_model

CONVERGENCE_SETTINGS = als.AlsSettings(iterations=30, tolerance=1e-4)


def als_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ALS job on the ratings file and return each user's top track with its name."""
    ratings_dir = inputs.restore_ratings_files(spark, data_dir)
    return recommend.als_recommend_job(spark, ratings_dir, new_folder(spark, "als"))


def play_log_to_als_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS from the raw play logs and return each user's top track, using the logs' keys."""
    log_dir = inputs.restore_log_files(spark, data_dir)
    return recommend.recommend_from_play_log(
        spark, log_dir, new_folder(spark, "log-to-als"), "als"
    )


def train_and_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both recommenders, then reload them to serve the recommendation requests."""
    output_dir = new_folder(spark, "recommenders")
    answering.train_recommenders(read_table(spark, data_dir, "ratings"), output_dir)
    recommenders = answering.Recommenders.load(spark, output_dir)
    return recommenders.answer(read_table(spark, data_dir, "rec_requests"))


def release_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and promote it if it has more hits on later ratings than the current one."""
    ratings = inputs.ratings(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    current_model = inputs.load_current_model(spark, data_dir)
    return release.release_model(
        current_model, ratings, updates, new_folder(spark, "releases")
    )


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded initial factor vector for each rated track."""
    valid_ratings = read_table(spark, data_dir, "ratings").where(is_valid_rating())
    return factors.explode_vectors(als.init_factors(valid_ratings))


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the zero-filled model, and return all saved factors."""
    fit = training.train_zero_filled(
        inputs.ratings(spark, data_dir), new_folder(spark, "als")
    )
    return fit.model.entries()


def als_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled model's full-matrix RMSE after each iteration, and the mean RMSE."""
    fit = als.als_fit(inputs.load_rating_matrix(spark, data_dir))
    return als.training_curve(spark, fit).drop("converged")


def als_fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the zero-filled model, stopping early once the RMSE converges."""
    ratings = inputs.ratings(spark, data_dir)
    fit = training.train_zero_filled(
        ratings, new_folder(spark, "als"), CONVERGENCE_SETTINGS
    )
    return als.training_curve(spark, fit).drop("mean_rmse")


def als_warm_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated ratings, warm-starting from the saved track vectors."""
    ratings = apply_updates(
        inputs.ratings(spark, data_dir), inputs.updates(spark, data_dir)
    )
    initial_vectors = inputs.load_current_model(spark, data_dir).tracks
    fit = training.train_zero_filled(
        ratings, new_folder(spark, "als"), start=initial_vectors
    )
    return als.training_curve(spark, fit).selectExpr(
        "iteration",
        "rmse",
        f"{fit.n_users}L AS n_users",
        f"{fit.n_tracks}L AS n_tracks",
    )


def solve_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each user's vector from their current ratings and the saved track vectors."""
    model = inputs.load_current_model(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    return factors.explode_vectors(
        als.solve_factors(materialize(ratings), model.tracks, "user_id")
    )


def fold_in_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold unknown rated tracks into a copy of the saved track factors; return the new vectors."""
    model = inputs.load_current_model(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    new_vectors = training.fold_in_tracks(model, ratings, new_folder(spark, "fold-in"))
    return factors.explode_vectors(new_vectors)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated user-track pair with the saved model."""
    return factors.als_predict(
        inputs.load_current_model(spark, data_dir), inputs.ratings(spark, data_dir)
    )


def reconstruction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's reconstruction RMSE on the current ratings."""
    model = inputs.load_current_model(spark, data_dir)
    return factors.reconstruction_rmse(model, inputs.ratings(spark, data_dir))


def als_recommend_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top track from the saved model, penalizing already-rated tracks."""
    ratings = materialize(inputs.ratings(spark, data_dir))
    top_tracks = factors.als_recommend(
        inputs.load_current_model(spark, data_dir), ratings
    )
    names = track_names(
        read_table(spark, data_dir, "ratings").where("song IS NOT NULL"), "first"
    )
    return attach_names(
        top_tracks.selectExpr("user_id", "track_id", "score", "int(seen) AS seen"),
        names,
    )


def als_recommend_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current model with a search index, then use it to serve only the requesting users."""
    path = new_folder(spark, "indexed-model")
    save_model(inputs.load_current_model(spark, data_dir).indexed(), path, settings={})
    model, _ = load_model(spark, path)
    requests = read_table(spark, data_dir, "rec_requests")
    ratings = materialize(filter_by_users(inputs.ratings(spark, data_dir), requests))
    return factors.als_recommend(model, ratings, requests).select(
        "user_id", "track_id", "score"
    )


def als_explain_best_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated tracks that contribute most to the score of each user's top track."""
    track_vectors = inputs.load_current_model(spark, data_dir).tracks
    return factors.explain_best_tracks(
        inputs.ratings(spark, data_dir), track_vectors, als.REG_PARAM
    )


def approx_als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated tracks per user using approximate search over the saved model."""
    ratings = materialize(inputs.ratings(spark, data_dir))
    model = inputs.load_current_model(spark, data_dir)
    return factors.als_recommend_new(model, ratings, recall=TARGET_RECALL).drop("rank")


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors per track by cosine similarity of the saved vectors."""
    model = inputs.load_current_model(spark, data_dir)
    return approx_cosine_neighbors(model.tracks, model.tracks, model.rank, n=10).drop(
        "rank"
    )


def als_fit_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on observed ratings only, and return all saved factors."""
    ratings = range_partition_ratings(read_table(spark, data_dir, "ratings"))
    return training.train_observed(ratings, new_folder(spark, "als-observed")).entries()


def als_observed_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an observed-ratings model on the training set, and predict the holdout ratings."""
    train, test = inputs.split(spark, data_dir)
    return training.train_tuned(
        materialize(train), new_folder(spark, "als-tuned")
    ).predict(test)


def als_fit_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train implicit ALS on play counts before the last month; return five unplayed tracks per user."""
    history, _ = inputs.load_backtest_split(spark, data_dir)
    return training.train_implicit_and_recommend(
        history, new_folder(spark, "als-implicit")
    )
