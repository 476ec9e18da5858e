"""Test ALS on the zero-filled rating matrix against a dense NumPy reference."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import TaskContext

from earshot.operators.als import AlsSettings, als_fit
from earshot.operators.factors import als_recommend
from earshot.operators.linalg import BroadcastMultiplier
from earshot.operators.matrix import SparseMatrix
from earshot.plans.recommend import recommend_from_play_log
from earshot.queries import (
    evaluation,
    factors,
    inputs,
    inputs_sql,
    neighbors_sql,
    ratings_sql,
    streams,
)
from earshot.runtime import checkpoint, create_small_dataframe
from tests.support import dense
from tests.support.batch import parametrize_query_results
from tests.support.failures import list_completed_writes, stop_at
from tests.support.frames import CELLS_SCHEMA, rows, run_duckdb_query, vectors

TWO_BY_THREE_RATINGS = [(0, 0, 5), (0, 1, 3), (1, 0, 4), (1, 2, 1)]


def fit_reference_als(cells, rank=15, **settings):
    matrix = dense.matrix(cells)
    return matrix, *dense.fit_als(
        matrix.ratings, dense.start(matrix.tracks, rank), **settings
    )


def assert_factors_close(entries, id_col, expected_ids, expected):
    actual_ids, actual = dense.entries_to_matrix(entries, id_col)
    assert_array_equal(actual_ids, expected_ids)
    assert_allclose(actual, expected, rtol=0, atol=1e-10)


def test_single_iteration_matches_hand_computed_values(spark, either_plan):
    matrix = SparseMatrix.of(
        create_small_dataframe(spark, TWO_BY_THREE_RATINGS, CELLS_SCHEMA)
    )
    initial_factors = vectors(spark, "track_id", range(3), np.ones((3, 1)))
    fit = als_fit(matrix, AlsSettings(rank=1, iterations=1), initial_factors)

    values = [row[-1] for row in rows(fit.model.entries())]
    assert values == pytest.approx(
        [2.023206, 0.809282, 0.168600, 2.664890, 1.665556], abs=1e-6
    )
    assert fit.errors == pytest.approx([0.795588], abs=1e-6)
    assert rows(als_recommend(fit.model, matrix.cells), "user_id", "track_id") == [
        (0, 2),
        (1, 1),
    ]


def test_fit_with_rank_greater_than_row_count(spark):
    cells = create_small_dataframe(spark, TWO_BY_THREE_RATINGS, CELLS_SCHEMA)
    fit = als_fit(SparseMatrix.of(cells), AlsSettings(iterations=3))
    matrix, x, _, errors = fit_reference_als(cells.toArrow().to_pandas(), iterations=3)
    assert_factors_close(
        fit.model.entries().where("side = 'user'"), "id", matrix.users, x
    )
    assert_allclose(fit.errors, errors, rtol=1e-7)


@parametrize_query_results(factors.als_fit)
def test_factors_match_reference(result, data_dir):
    matrix, x, y, _ = fit_reference_als(dense.view(data_dir, "cells"))
    assert_factors_close(result.where("side = 'user'"), "id", matrix.users, x)
    assert_factors_close(result.where("side = 'track'"), "id", matrix.tracks, y)


@parametrize_query_results(factors.als_training_curve, on=["sample"])
def test_training_curve(result, data_dir):
    errors = fit_reference_als(dense.view(data_dir, "cells"))[-1]
    expected = [(i, error, np.mean(errors)) for i, error in enumerate(errors, start=1)]
    assert_allclose(rows(result), expected, rtol=1e-10)


@parametrize_query_results(factors.als_fit_until_converged, on=["sample"])
def test_training_stops_on_convergence(result, data_dir):
    errors = np.array(
        fit_reference_als(dense.view(data_dir, "cells"), iterations=30)[-1]
    )
    n_iterations = np.flatnonzero(np.abs(np.diff(errors)) <= 1e-4 * errors[:-1])[0] + 2
    expected = [
        (i, errors[i - 1], i == n_iterations) for i in range(1, n_iterations + 1)
    ]
    assert_allclose(rows(result), expected, rtol=1e-10)


@parametrize_query_results(factors.als_warm_retrain, on=["odd"])
def test_warm_start_retraining(result, data_dir):
    matrix = dense.matrix(dense.view(data_dir, "updated"))
    initial_factors = dense.align_vectors(
        *dense.load_saved_vectors(data_dir, "track"), matrix.tracks
    )
    errors = dense.fit_als(matrix.ratings, initial_factors)[-1]
    expected = [
        (i, error, *matrix.ratings.shape) for i, error in enumerate(errors, start=1)
    ]
    assert_allclose(rows(result), expected, rtol=1e-10)


def test_resumed_pipeline_reuses_ratings_and_completed_iterations(
    spark, odd_dir, tmp_path
):
    args = spark, inputs.restore_log_files(spark, odd_dir), str(tmp_path), "als"
    with stop_at("tracks", 4):
        recommend_from_play_log(*args)
    prepared_writes = list_completed_writes(tmp_path / "prepared")
    assert_matches_log_reference(recommend_from_play_log(*args), odd_dir)
    assert list_completed_writes(tmp_path / "prepared") == prepared_writes
    assert len(list_completed_writes(*tmp_path.glob("als/progress/*/tracks"))) == 10


def test_retried_task_is_not_double_counted(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost on purpose")

    def checkpoint_with_task_failure(df):
        return checkpoint(df.mapInArrow(fail_first_attempt, df.schema))

    ones = vectors(spark, "track_id", range(3), np.ones((3, 1)))
    with BroadcastMultiplier(
        SparseMatrix.of(
            create_small_dataframe(spark, TWO_BY_THREE_RATINGS, CELLS_SCHEMA)
        ),
        1,
    ) as multiply:
        product = multiply(ones, np.eye(1), checkpoint_with_task_failure)
    assert rows(product.table) == [(0, [8.0]), (1, [5.0])]
    assert product.gram.item() == 8**2 + 5**2


@parametrize_query_results(factors.solve_user_factors)
def test_solve_user_factors(result, data_dir):
    tracks, y = dense.load_saved_vectors(data_dir, "track")
    matrix = dense.matrix(dense.view(data_dir, "cells"), tracks=tracks)
    expected = dense.solve_ridge(matrix.ratings, y, 0.001 * len(matrix.users))
    assert_factors_close(result, "user_id", matrix.users, expected)


@parametrize_query_results(factors.als_explain_best_track)
def test_explain_best_track(result, data_dir):
    tracks, y = dense.load_saved_vectors(data_dir, "track")
    matrix = dense.matrix(dense.view(data_dir, "cells"), tracks=tracks)
    influence = (
        y @ np.linalg.inv(y.T @ y + 0.001 * len(matrix.users) * np.eye(15)) @ y.T
    )
    best_idx = dense.top_n_columns(
        matrix.ratings @ influence - 5 * (matrix.ratings >= 1), 1
    )[:, 0]
    contributions = matrix.ratings * influence[best_idx]
    top_sources = dense.top_n_columns(np.where(matrix.rated, contributions, -np.inf), 3)
    expected = [
        (
            user,
            tracks[best_idx[row]],
            rank,
            tracks[col],
            contributions[row].sum(),
            contributions[row, col],
        )
        for row, (user, sources) in enumerate(zip(matrix.users, top_sources))
        for rank, col in enumerate(sources[matrix.rated[row, sources]], start=1)
    ]
    actual = rows(
        result,
        "user_id",
        "track_id",
        "rank",
        "source_track_id",
        "score",
        "contribution",
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], atol=1e-9
    )


@parametrize_query_results(factors.fold_in_new_tracks)
def test_fold_in_new_tracks(result, data_dir):
    users, x = dense.load_saved_vectors(data_dir, "user")
    matrix = dense.matrix(dense.view(data_dir, "cells"), users=users)
    is_new = ~np.isin(matrix.tracks, dense.load_saved_vectors(data_dir, "track")[0])
    expected = dense.solve_ridge(matrix.ratings.T, x, 0.001 * len(matrix.tracks))
    assert_factors_close(result, "track_id", matrix.tracks[is_new], expected[is_new])


@parametrize_query_results(streams.stream_fold_in_users)
def test_stream_fold_in_users(result, data_dir):
    tracks, y = dense.load_saved_vectors(data_dir, "track")
    updated_users = np.unique(dense.view(data_dir, "latest").user_id)
    matrix = dense.matrix(dense.view(data_dir, "updated"), updated_users, tracks)
    penalty = 0.001 * dense.view(data_dir, "cells").user_id.nunique()
    assert_factors_close(
        result, "user_id", updated_users, dense.solve_ridge(matrix.ratings, y, penalty)
    )


def expected_best_tracks(data_dir, *ctes):
    """Return each user's first row, the first row of their top-scoring track, and its score."""
    matrix, x, y, _ = fit_reference_als(
        dense.view(data_dir, "cells", *ctes, inputs_sql.LATEST_RATINGS_CTE)
    )
    best_idx = dense.top_n_columns(x @ y.T - 5 * (matrix.ratings >= 1), 1)[:, 0]
    valid_ratings = dense.view(data_dir, "usable", *ctes).sort_values("row_id")
    users = valid_ratings.drop_duplicates("user_id").sort_values("user_id")
    tracks = (
        valid_ratings.drop_duplicates("track_id").sort_values("track_id").iloc[best_idx]
    )
    return users, tracks, (x * y[best_idx]).sum(axis=1)


@parametrize_query_results(factors.als_recommend_job)
def test_recommend_job_from_ratings_file(result, data_dir):
    users, tracks, scores = expected_best_tracks(
        data_dir, ratings_sql.PARSED_RATINGS_CTE
    )
    actual = rows(result)
    assert [row[:3] for row in actual] == list(
        zip(users.user_id, tracks.track_id, tracks.song)
    )
    assert_allclose([row[3] for row in actual], scores, atol=1e-10)


@parametrize_query_results(factors.play_log_to_als_recs, on=["sample"])
def test_pipeline_from_play_logs(result, data_dir):
    assert_matches_log_reference(result, data_dir)


def assert_matches_log_reference(result, data_dir):
    ctes = inputs_sql.PARSED_LOG_CTE, inputs_sql.ratings_from_plays_cte("logged")
    users, tracks, scores = expected_best_tracks(data_dir, *ctes)
    actual = rows(result)
    assert [row[:3] for row in actual] == list(
        zip(users.user_key, tracks.track_key, tracks.song)
    )
    assert_allclose([row[3] for row in actual], scores, atol=1e-10)


def holdout_errors(data_dir, **settings):
    matrix, x, y, _ = fit_reference_als(dense.view(data_dir, "train"), **settings)
    test = dense.view(data_dir, "test")
    user_factors = dense.align_vectors(matrix.users, x, test.user_id)
    return test.rating - (
        user_factors * dense.align_vectors(matrix.tracks, y, test.track_id)
    ).sum(axis=1)


@parametrize_query_results(evaluation.als_parameter_sweep, on=["odd"])
def test_parameter_sweep(result, data_dir):
    grid = [(5, 1e-5), (5, 1e-3), (15, 1e-5), (15, 1e-3)]
    expected = [
        (trial, rank, reg, dense.rmse(holdout_errors(data_dir, rank=rank, reg=reg)))
        for trial, (rank, reg) in enumerate(grid, start=1)
    ]
    assert_allclose(rows(result), expected, rtol=1e-10)


@parametrize_query_results(evaluation.als_ranking_quality, on=["odd"])
def test_ranking_quality(result, data_dir):
    matrix, x, y, _ = fit_reference_als(dense.view(data_dir, "train"))
    top_tracks = matrix.tracks[
        dense.top_n_columns(np.where(matrix.rated, -np.inf, x @ y.T), 5)
    ]
    recommendations = dict(zip(matrix.users, top_tracks))
    expected = []
    for user, held_out in dense.view(data_dir, "test").groupby("user_id").track_id:
        hits = held_out.isin(recommendations.get(user, [])).sum()
        expected.append((user, len(held_out), hits, hits / 5, hits / len(held_out)))
    assert rows(result) == expected


@parametrize_query_results(evaluation.compare_models_holdout, on=["sample"])
def test_model_comparison(result, data_dir):
    knn = run_duckdb_query(neighbors_sql.HELD_OUT_PREDICTIONS, data_dir).to_pandas()
    user_means = dense.view(data_dir, "train").groupby("user_id").rating.mean()
    errors = {
        "als": holdout_errors(data_dir),
        "knn": knn.rating - knn.prediction,
        "user_mean": knn.rating - knn.user_id.map(user_means).fillna(0),
    }
    actual = rows(result)
    assert [row[0] for row in actual] == list(errors)
    expected = [(len(e), dense.rmse(e), np.abs(e).mean()) for e in errors.values()]
    assert_allclose([row[1:] for row in actual], expected, rtol=1e-10)


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError):
        AlsSettings(iterations=0)
