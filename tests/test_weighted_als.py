"""Test the fit and holdout accuracy of the observed-ratings and implicit-feedback ALS models."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators.als import AlsSettings
from earshot.operators.matrix import SparseMatrix
from earshot.queries import factors
from tests.support import dense
from tests.support.batch import parametrize_query_results
from tests.support.frames import CELLS_SCHEMA, rows, run_duckdb_query, vectors


@parametrize_query_results(factors.als_fit_observed)
def test_observed_ratings_model_converges_with_low_training_error(result, data_dir):
    cells = dense.view(data_dir, "cells")
    matrix = dense.matrix(cells)
    users, x = dense.entries_to_matrix(result.where("side = 'user'"), "id")
    tracks, y = dense.entries_to_matrix(result.where("side = 'track'"), "id")
    assert (list(users), list(tracks)) == (list(matrix.users), list(matrix.tracks))
    assert x.shape[1] == 15

    def residuals(x):
        return (matrix.ratings - x @ y.T)[matrix.rated]

    def objective(x):
        l2_penalty = matrix.rated.sum(1) @ (x**2).sum(1) + matrix.rated.sum(0) @ (
            y**2
        ).sum(1)
        return np.sum(residuals(x) ** 2) + 0.001 * l2_penalty

    refit_user_factors = [
        dense.solve_ridge(ratings[rated], y[rated], 0.001 * rated.sum())
        for ratings, rated in zip(matrix.ratings, matrix.rated)
    ]
    assert objective(np.array(refit_user_factors)) > 0.999 * objective(x)
    assert dense.rmse(residuals(x)) <= 0.5 * cells.rating.std()


@parametrize_query_results(factors.als_observed_tuned, on=["sample"])
def test_tuned_model_beats_user_mean_baseline(result, data_dir):
    train = dense.view(data_dir, "train")
    test = dense.view(data_dir, "test")
    predictions = result.toArrow().to_pandas()
    assert len(predictions) == len(predictions.merge(test)) == len(test)

    baseline = test.user_id.map(train.groupby("user_id").rating.mean()).fillna(
        train.rating.mean()
    )
    assert dense.rmse(predictions.rating - predictions.prediction) < 0.8 * dense.rmse(
        test.rating - baseline
    )


@parametrize_query_results(factors.als_fit_implicit, on=["sample"])
def test_implicit_model_predicts_holdout_plays(result, data_dir):
    plays = run_duckdb_query(
        "SELECT DISTINCT user_key, track_key, played_at >= '2024-06-01' AS later FROM plays",
        data_dir,
    )
    plays = plays.to_pandas().dropna()
    history = plays[plays.later.eq(False)]
    holdout = plays[plays.later.eq(True)]
    recommendations = result.toArrow().to_pandas()

    by_user = recommendations.sort_values("rank").groupby("user_key")
    assert by_user["rank"].agg(list).to_dict() == dict.fromkeys(
        history.user_key, [1, 2, 3, 4, 5]
    )
    assert by_user.score.is_monotonic_decreasing.all()
    assert recommendations.merge(history).empty

    popular_tracks = (
        history.groupby("track_key")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    holdout_pairs = set(zip(holdout.user_key, holdout.track_key))
    baseline_hits = sum(
        (user, track) in holdout_pairs
        for user, seen_tracks in history.groupby("user_key").track_key
        for track in popular_tracks[~popular_tracks.isin(seen_tracks)][:5]
    )
    assert (
        len(recommendations.merge(holdout))
        > (1.0 if by_user.ngroups >= 1000 else 0.5) * baseline_hits
    )
