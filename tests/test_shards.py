"""Tests for results and data movement of sharded iterations on factors too large to broadcast."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators import als, shards
from earshot.operators.als import AlsSettings
from earshot.operators.matrix import SparseMatrix
from earshot.operators.spectrum import singular_values
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from tests.support import dense
from tests.support.failures import stop_at
from tests.support.frames import CELLS_SCHEMA, rows

N_USERS, N_TRACKS = 80, 240

LARGE_DATA_SETTINGS = {
    "spark.earshot.broadcastBytes": "0",
    "spark.earshot.laneRows": "60",
}


@pytest.fixture(scope="module")
def ratings():
    """Return a dense ratings matrix with eight clusters and a few cross-cluster ratings.

    To add skew, all users rate track 0, half rate track 1, and user 7 rates every third track.
    """
    rng = np.random.default_rng(2)
    same_cluster = np.arange(N_USERS)[:, None] % 8 == np.arange(N_TRACKS) % 8
    is_rated = rng.random(same_cluster.shape) < np.where(same_cluster, 0.7, 0.003)
    is_rated[:, 0] = is_rated[7, ::3] = is_rated[::2, 1] = True
    return is_rated * rng.integers(1, 6, is_rated.shape)


@pytest.fixture(scope="module")
def matrix(spark, ratings):
    cells = [
        (*index, int(rating)) for index, rating in np.ndenumerate(ratings) if rating
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return SparseMatrix.of(create_small_dataframe(spark, cells, CELLS_SCHEMA))


@contextmanager
def stored_tables(matrix):
    """Record an (original, checkpointed) DataFrame pair for each checkpoint within the block."""
    checkpoints = []
    dataframe_cls = type(matrix.cells)
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpoints.append((df, original_checkpoint(df)))
        return checkpoints[-1][1]

    with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint):
        yield checkpoints


def count_track_tables(checkpoints):
    return sum(
        checkpointed_df.count() >= N_TRACKS for _, checkpointed_df in checkpoints
    )


def collect_vectors(vectors_df):
    return np.array([vector for _, vector in rows(vectors_df)])


def test_singular_values_checkpoints_only_initial_track_vectors(matrix, ratings):
    cells = matrix.cells.selectExpr("'u' || user_id AS user_id", "track_id", "rating")
    string_id_matrix = matrix.restricted(cells)
    with stored_tables(matrix) as checkpoints:
        actual = [value for _, value in rows(singular_values(string_id_matrix, n=5))]
    assert_allclose(actual, np.linalg.svdvals(ratings)[:5], rtol=0.025)
    assert count_track_tables(checkpoints) == 1


def test_most_tracks_are_routed_to_single_shard(matrix):
    with shards.sharded(matrix, rank=1) as sharded_matrix:
        track_routes = rows(
            sharded_matrix.lists.where("NOT is_row AND NOT is_split"), "shard", "to"
        )
    assert len({shard for shard, _ in track_routes}) == 2
    assert (
        sum(destinations == [shard] for shard, destinations in track_routes)
        > 0.6 * N_TRACKS
    )


def test_als_fit_many_checkpoints_only_initial_and_final_track_vectors(matrix, ratings):
    trials = [AlsSettings(rank=rank, iterations=3) for rank in (2, 3)]
    with stored_tables(matrix) as checkpoints:
        model = als.als_fit_many(matrix, trials)
    reference_fits = [
        dense.fit_als(ratings, dense.start(range(N_TRACKS), t.rank), 3) for t in trials
    ]
    assert_allclose(
        collect_vectors(model.users),
        np.hstack([x for x, _, _ in reference_fits]),
        atol=1e-10,
    )
    assert_allclose(
        collect_vectors(model.tracks),
        np.hstack([y for _, y, _ in reference_fits]),
        atol=1e-10,
    )
    assert count_track_tables(checkpoints) == 2


def test_training_errors_are_exact_without_intermediate_track_checkpoints(
    matrix, ratings
):
    with stored_tables(matrix) as checkpoints:
        fit = als.als_fit(matrix, AlsSettings(iterations=2))
    x, _, errors = dense.fit_als(ratings, dense.start(range(N_TRACKS), 15), 2)
    assert_allclose(fit.errors, errors, rtol=1e-10)
    assert_allclose(collect_vectors(fit.model.users), x, atol=1e-10)
    assert count_track_tables(checkpoints) == 2


def test_sharded_fit_resumes_after_interruption(matrix, ratings, tmp_path):
    fit_args = matrix, AlsSettings(rank=2, iterations=2), None, str(tmp_path)
    with stop_at("tracks", 1):
        als.als_fit(*fit_args)
    fit = als.als_fit(*fit_args)
    _, y, errors = dense.fit_als(ratings, dense.start(range(N_TRACKS), 2), 2)
    assert_allclose(fit.errors, errors, rtol=1e-10)
    assert_allclose(collect_vectors(fit.model.tracks), y, atol=1e-10)


def assert_sharded_fit_matches(spark, matrix, fit_fn):
    expected = fit_fn()
    with session_settings(spark, LARGE_DATA_SETTINGS), stored_tables(
        matrix
    ) as checkpoints:
        actual = fit_fn()
    assert_allclose(
        collect_vectors(actual.users), collect_vectors(expected.users), atol=1e-9
    )
    assert_allclose(
        collect_vectors(actual.tracks), collect_vectors(expected.tracks), atol=1e-9
    )
    assert count_track_tables(checkpoints) == 1


def test_initial_vectors_are_cogrouped_once_when_user_is_split_across_shards(matrix):
    with stored_tables(matrix) as checkpoints:
        als.als_fit(matrix, AlsSettings(rank=2, iterations=1))
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df, _ in checkpoints
    ]
    first_pass_plan = next(plan for plan in plans if "FlatMapCoGroups" in plan)
    assert first_pass_plan.count("FlatMapCoGroups") == 1
