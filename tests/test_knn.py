"""Test similarity and the k-NN model against hand-computed and brute-force results."""

from unittest import mock

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators import voting
from earshot.operators.evaluation import fit_blend_weights, holdout_rmse, knn_sweep
from earshot.operators.knn import knn_predict, knn_recommend, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.similarity import similar_pairs
from earshot.queries import evaluation, factors_sql, neighbors, neighbors_sql
from earshot.runtime import materialize, create_small_dataframe
from earshot.session import session_settings
from tests.support import dense, odd_tables
from tests.support.batch import parametrize_query_results
from tests.support.frames import (
    CELLS_SCHEMA,
    assert_same_rows,
    build_rank_one_model,
    rows,
    run_duckdb_query,
)

USER_RATINGS = {
    0: {0: 5, 1: 3, 2: 4},
    1: {0: 5, 1: 3, 3: 2},
    2: {0: 1, 1: 5, 2: 2, 4: 5},
    3: {2: 4, 3: 1},
    4: {5: 3},
}
HELD_OUT_RATINGS = [(0, 3, 3), (0, 4, 5), (4, 0, 3), (9, 0, 2)]


@pytest.fixture(scope="module")
def small(spark):
    cells = [
        (user, *entry)
        for user, ratings in USER_RATINGS.items()
        for entry in ratings.items()
    ]
    matrix = SparseMatrix.of(create_small_dataframe(spark, cells, CELLS_SCHEMA))
    return matrix, materialize(top_neighbors(matrix, min_common=2))


def test_similarity_uses_common_tracks_only(small):
    expected = [(0, 1, 1.0, 2), (0, 2, 0.722957, 3), (1, 2, 0.672673, 2)]
    assert_allclose(rows(similar_pairs(small[0], min_common=2)), expected, atol=1e-6)


def test_predictions_are_mean_centered_and_unclipped_with_fallbacks(spark, small):
    held_out_df = create_small_dataframe(spark, HELD_OUT_RATINGS, CELLS_SCHEMA)
    predictions = knn_predict(*small, held_out_df.drop("rating"))
    expected = [(0, 3, 8 / 3, 1), (0, 4, 5.75, 1), (4, 0, 3.0, 0), (9, 0, 0.0, 0)]
    assert_allclose(rows(predictions), expected)
    assert_allclose(
        rows(holdout_rmse(predictions, held_out_df), "rmse"), [(1.080927,)], atol=1e-6
    )


def test_top_k_neighbors_are_selected_before_filtering_by_track(spark, small):
    errors = knn_sweep(
        *small,
        create_small_dataframe(spark, HELD_OUT_RATINGS, CELLS_SCHEMA),
        sizes=[1, 2, 50],
    )
    expected = [(1, 4, 1.130388), (2, 4, 1.080927), (50, 4, 1.080927)]
    assert_allclose(rows(errors), expected, atol=1e-6)


def test_recommendations_break_ties_by_track_id(small):
    recs_df = knn_recommend(*small).where("user_id = 0")
    expected = [
        (1, 4, 5.0),
        (2, 1, 3.839205),
        (3, 0, 3.321590),
        (4, 2, 2.0),
        (5, 3, 2.0),
    ]
    assert_allclose(rows(recs_df, "rank", "track_id", "score"), expected, atol=1e-6)
    unseen_recs_df = knn_recommend(*small, exclude_seen=True).where("user_id = 0")
    assert rows(unseen_recs_df, "rank", "track_id", "nearest_rater_id") == [
        (1, 4, 2),
        (2, 3, 1),
    ]


def test_approx_neighbors_have_high_recall_regardless_of_plan(spark, sample_dir):
    exact = run_duckdb_query(neighbors_sql.USER_NEIGHBORS, sample_dir).to_pandas()
    approx = neighbors.approx_top_neighbors(spark, sample_dir).toArrow()
    matched = exact.merge(approx.to_pandas(), on=["user_id", "neighbor_id", "n_common"])
    assert 0.9 * len(exact) <= len(matched) < len(exact)
    assert_allclose(matched.similarity_x, matched.similarity_y)
    for lane_rows in ("150", "60"):
        with session_settings(spark, {"spark.earshot.laneRows": lane_rows}):
            assert_same_rows(neighbors.approx_top_neighbors(spark, sample_dir), approx)


@parametrize_query_results(evaluation.blend_predictions)
def test_blend_weights_match_least_squares_fit(result, data_dir):
    knn, als = (
        run_duckdb_query(sql, data_dir).to_pandas()
        for sql in (neighbors_sql.HELD_OUT_PREDICTIONS, factors_sql.MODEL_PREDICTIONS)
    )
    joined = knn.merge(als, on=["user_id", "track_id", "rating"])
    design = np.column_stack(
        [np.ones(len(joined)), joined.prediction_x, joined.prediction_y]
    )
    weights = np.linalg.lstsq(design, joined.rating)[0]
    errors = dense.rmse(joined.rating - joined.prediction_x), dense.rmse(
        joined.rating - design @ weights
    )
    actual = rows(result)
    assert_allclose(actual, [(len(joined), *weights, *errors)], rtol=1e-9)


@pytest.mark.parametrize("knn", [[0.3, 0.1 + 0.2, 0.3], [0.1, 0.2, 0.3]])
def test_blend_weights_are_null_for_collinear_predictions(spark, knn):
    model = build_rank_one_model(spark, {0: 1}, {0: 1, 1: 2, 2: 3})
    records = [(0, track, track**2, prediction) for track, prediction in enumerate(knn)]
    blend = fit_blend_weights(
        create_small_dataframe(spark, records, f"{CELLS_SCHEMA}, prediction double"),
        model,
    ).first()
    assert blend.n == 3 and blend.knn_rmse > 0
    assert (
        blend.intercept
        is blend.knn_weight
        is blend.als_weight
        is blend.blend_rmse
        is None
    )


@pytest.fixture(scope="module")
def giants_dir(tmp_path_factory):
    """Write skewed ratings: partly overlapping heavy users and a hot track similar to many others."""
    rng = np.random.default_rng(5)
    is_rated = rng.random((80, 2000)) < 0.002
    is_rated[:, :20] |= rng.random((80, 20)) < 0.7
    is_rated[:, 20:150] |= rng.random((80, 130)) < 0.16
    is_rated[:, 0], is_rated[7, :1300], is_rated[8, 1250:], is_rated[9, ::9] = (
        True,
        True,
        True,
        True,
    )
    ratings = rng.choice([0, 1, 1, 1, 2, 3, 4, 5], is_rated.shape)
    ratings[:, 0] = 3
    cells = np.column_stack([np.argwhere(is_rated), ratings[is_rated]]).tolist()
    records = [(row_id, "song", 1, *cell) for row_id, cell in enumerate(cells)]
    return odd_tables.write({"ratings": records}, tmp_path_factory.mktemp("giants"))


@pytest.mark.parametrize(
    "query, definition",
    [
        (neighbors.knn_recommend_unseen, neighbors_sql.UNSEEN_RECOMMENDATIONS),
        (neighbors.item_knn_recommend, neighbors_sql.ITEM_BASED_RECOMMENDATIONS),
    ],
    ids=["by listeners", "by tracks"],
)
def test_pruning_oversized_rows_preserves_recommendations(
    spark, giants_dir, at_scale, query, definition
):
    with mock.patch.object(
        voting, "_giant_votes", wraps=voting._giant_votes
    ) as pruning_spy:
        assert_same_rows(
            query(spark, giants_dir), run_duckdb_query(definition, giants_dir)
        )
    pruning_spy.assert_called_once()
    multi_vote_df = pruning_spy.call_args.args[1].where("size(_votes) > 1")
    assert multi_vote_df.isEmpty() == (query is neighbors.item_knn_recommend)
