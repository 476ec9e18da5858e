"""Test k-NN results and shuffle behavior on matrices too large to broadcast."""

import re
from unittest import mock

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators import blocks, evaluation, factors, knn, similarity
from earshot.runtime import materialize, create_small_dataframe
from earshot.session import session_settings
from earshot.sources import filesystem
from tests.support import dense
from tests.support.frames import get_executed_plan, build_rank_one_model, rows
from tests.test_similarity_join import (
    brute_force_top_k,
    brute_force_pairs,
    to_sparse_matrix,
)

# Matches a shuffle with one row per (pair, track) combination.
PROBE_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\(\w+#\w+, track_id#\w+, \d+\), REPARTITION_BY_NUM"
)


def build_clustered_ratings(spark, lane_rows):
    """Build four clusters of 30 users and 30 tracks each.

    Every user rates track 0, and user 7 rates every track.
    """
    rng = np.random.default_rng(1)
    same_cluster = np.arange(120)[:, None] % 4 == np.arange(120) % 4
    is_rated = rng.random((120, 120)) < np.where(same_cluster, 0.6, 0.02)
    is_rated[:, 0] = is_rated[7] = True
    ratings = is_rated * rng.integers(1, 6, is_rated.shape)
    no_broadcast_conf = {
        "spark.earshot.broadcastBytes": "0",
        "spark.earshot.taskRows": "20000",
    }
    with session_settings(spark, no_broadcast_conf):
        return to_sparse_matrix(spark, ratings, is_rated, lane_rows), ratings, is_rated


@pytest.fixture(scope="module")
def even(spark):
    return build_clustered_ratings(spark, lane_rows=200)


@pytest.fixture(scope="module")
def skewed(spark):
    return build_clustered_ratings(spark, lane_rows=50)


def test_candidate_scoring_avoids_per_track_shuffle(spark, even):
    matrix, ratings, is_rated = even
    candidates = spark.range(120**2).selectExpr(
        "id DIV 120 AS user_a", "id % 120 AS user_b"
    )
    actual = similarity.score_candidate_pairs(
        matrix, candidates.where("user_a < user_b"), 10
    )
    assert not PROBE_SHUFFLE_PATTERN.search(get_executed_plan(actual))
    assert_allclose(
        rows(actual),
        brute_force_pairs(ratings, is_rated, lambda n: np.triu(n >= 10, 1)),
    )


def brute_force_neighbors(spark, ratings, is_rated):
    """Return each user's 20 nearest neighbors by brute force, as a DataFrame and a weight matrix."""
    records, weights = [], np.zeros((120, 120))
    for user, rank, neighbor, score, _ in brute_force_top_k(ratings, is_rated, 20):
        records.append((user, rank, int(neighbor), float(score)))
        weights[user, neighbor] = score
    schema = "user_id long, rank int, neighbor_id long, similarity double"
    return materialize(create_small_dataframe(spark, records, schema)), weights


@pytest.mark.parametrize("kind", ["even", "skewed"])
def test_predict_uses_per_track_shuffle_only_for_skewed_neighbors(spark, request, kind):
    matrix, ratings, is_rated = request.getfixturevalue(kind)
    neighbors, weights = brute_force_neighbors(spark, ratings, is_rated)
    targets = spark.range(120**2).selectExpr(
        "id DIV 120 AS user_id", "id % 120 AS track_id"
    )
    actual = knn.knn_predict(matrix, neighbors, targets)
    assert bool(PROBE_SHUFFLE_PATTERN.search(get_executed_plan(actual))) == (
        kind == "skewed"
    )

    means = ratings.sum(axis=1, keepdims=True) / is_rated.sum(axis=1, keepdims=True)
    weight_sum = np.where(weights @ is_rated > 0, weights @ is_rated, 1)
    expected = means + weights @ ((ratings - means) * is_rated) / weight_sum
    assert_allclose(np.array(rows(actual))[:, 2], expected.ravel(), atol=1e-9)


def test_cross_validation_deletes_fold_files_before_next_fold(spark, even):
    fold_files, existing_file_counts = [], []

    def top_neighbors_spy(train):
        fold_files.append(train.cells.inputFiles()[0])
        existing_file_counts.append(
            sum(filesystem.exists(spark, path) for path in fold_files)
        )
        return knn.top_neighbors(train)

    with mock.patch.object(evaluation, "top_neighbors", top_neighbors_spy):
        errors = evaluation.knn_cross_validation(even[0].cells, folds=2)
    assert existing_file_counts == [1, 1]
    assert sum(n for (n,) in rows(errors, "n_test")) == even[0].n_cells


def test_pairs_that_cannot_reach_min_common_are_pruned_before_hot_track_join(skewed):
    matrix, ratings, is_rated = skewed
    with mock.patch.object(
        similarity, "_add_hits", wraps=similarity._add_hits
    ) as add_hits_spy:
        actual = rows(similarity.similar_pairs(matrix, 5))
    assert_allclose(
        actual, brute_force_pairs(ratings, is_rated, lambda n: np.triu(n >= 5, 1))
    )
    assert add_hits_spy.call_args.args[1].count() == len(actual)


def test_co_ratings_avoid_per_track_shuffle(even):
    matrix, ratings, is_rated = even
    actual = similarity.co_ratings(matrix)
    assert not PROBE_SHUFFLE_PATTERN.search(get_executed_plan(actual))
    assert rows(actual) == [
        (a, b, track, ratings[a, track], ratings[b, track])
        for a, b, _, _ in brute_force_pairs(
            ratings, is_rated, lambda n: np.triu(n >= 10, 1)
        )
        for track in np.flatnonzero(is_rated[a] & is_rated[b])
    ]


def test_affected_pair_scoring_looks_up_only_changed_cells(spark, even):
    matrix, ratings, is_rated = even
    changed_cells = create_small_dataframe(
        spark, [(7, 3), (7, 3), (7, 999)], "user_id long, track_id long"
    )
    actual = similarity.score_affected_pairs(matrix, changed_cells)
    assert not PROBE_SHUFFLE_PATTERN.search(get_executed_plan(actual))
    pairs = brute_force_pairs(ratings, is_rated, lambda n: np.triu(n >= 10, 1))
    assert_allclose(
        rows(actual), [p for p in pairs if 7 in p[:2] and is_rated[[*p[:2]], 3].all()]
    )


def test_single_heavy_user_does_not_force_full_vote_shuffle(spark, skewed):
    matrix, ratings, is_rated = skewed
    neighbors, weights = brute_force_neighbors(spark, ratings, is_rated)
    actual = knn.knn_recommend(matrix, neighbors, exclude_seen=True)
    assert re.search(
        r"keys=\[listener#\w+, track_id#\w+, _block#", get_executed_plan(actual)
    )

    weight_sum = weights @ is_rated
    scores = np.where(
        (weight_sum > 0) & ~is_rated,
        weights @ ratings / np.where(weight_sum, weight_sum, 1),
        -np.inf,
    )
    expected = [
        (user, rank, track, scores[user, track])
        for user, top_tracks in enumerate(dense.top_n_columns(scores, 5))
        for rank, track in enumerate(top_tracks, 1)
        if scores[user, track] > -np.inf
    ]
    assert_allclose(rows(actual, "user_id", "rank", "track_id", "score"), expected)


def test_block_join_does_not_rebalance_packed_histories(spark, even, at_scale):
    matrix, _, is_rated = even
    histories = matrix.cells.groupBy("user_id").agg({"track_id": "collect_list"})
    histories = histories.toDF("user_id", "tracks")
    key_lists = spark.range(10).selectExpr(
        "id", "array(struct(id + 1 AS user_id)) AS _list"
    )
    actual = blocks.join_in_blocks(
        materialize(key_lists), histories, ["user_id"], matrix.sizing, "1"
    )
    assert "REBALANCE" not in get_executed_plan(actual)
    lengths = rows(actual.selectExpr("id", "size(tracks)"))
    assert lengths == [(n, is_rated[n + 1].sum()) for n in range(10)]


@pytest.mark.parametrize("n_hubs", [0, 2])
def test_item_knn_excludes_rated_tracks_without_anti_join(spark, even, n_hubs):
    matrix, ratings, is_rated = even
    rng = np.random.default_rng(4)
    adjacency = rng.random((120, 120)) < 0.05
    adjacency[:, :n_hubs] = True
    weights = (
        adjacency * ~np.eye(120, dtype=bool) * rng.choice([0.5, 1.0], adjacency.shape)
    )
    edges = [
        (*index, float(weight)) for index, weight in np.ndenumerate(weights) if weight
    ]
    neighbors = create_small_dataframe(
        spark, edges, "track_id long, neighbor_id long, similarity double"
    )
    with session_settings(spark, {"spark.earshot.laneRows": "24"}):
        actual = knn.item_knn_recommend(matrix, neighbors)
    assert not re.search(
        r"Join \[listener#\w+, track_id#.*LeftAnti", get_executed_plan(actual)
    )

    weight_sum = is_rated @ weights.T
    weighted_ratings = ratings @ weights.T
    scores = np.where(
        (weight_sum > 0) & ~is_rated,
        weighted_ratings / np.where(weight_sum, weight_sum, 1),
        -np.inf,
    )
    expected = [
        (user, rank, track, scores[user, track])
        for user, top_tracks in enumerate(dense.top_n_columns(scores, 5))
        for rank, track in enumerate(top_tracks, 1)
        if scores[user, track] > -np.inf
    ]
    assert_allclose(rows(actual), expected)


def test_rerank_avoids_per_candidate_vector_shuffle(spark, at_scale):
    model = build_rank_one_model(spark, {0: 1, 1: -1}, {0: 1, 1: 2, 2: 3, 9: 4})
    candidates = spark.range(12).selectExpr("id DIV 4 AS user_id", "id % 4 AS track_id")
    actual = factors.rerank(candidates, model, n=4)
    assert "hashpartitioning(_block#" in get_executed_plan(actual)
    assert rows(actual, "user_id", "rank", "track_id", "model_score") == [
        *[(0, 1, 2, 3), (0, 2, 1, 2), (0, 3, 0, 1)],
        *[(1, 1, 0, -1), (1, 2, 1, -2), (1, 3, 2, -3)],
    ]


def get_shuffle_columns(df):
    """Execute the DataFrame and return the set of input column names for each shuffle."""
    df.collect()
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def test_predict_shuffles_uncentered_histories_with_one_mean_each(
    spark, even, at_scale
):
    matrix, ratings, is_rated = even
    neighbors, weights = brute_force_neighbors(spark, ratings, is_rated)
    targets = spark.range(120**2).selectExpr(
        "id DIV 120 AS user_id", "id % 120 AS track_id"
    )
    actual = knn.knn_predict(matrix, neighbors, targets)
    shuffle_columns = get_shuffle_columns(actual)
    assert {"user_id", "track_id", "rating"} not in shuffle_columns
    assert any({"_block", "_values", "_mean"} <= columns for columns in shuffle_columns)

    means = ratings.sum(axis=1, keepdims=True) / is_rated.sum(axis=1, keepdims=True)
    weight_sum = np.where(weights @ is_rated > 0, weights @ is_rated, 1)
    expected = means + weights @ ((ratings - means) * is_rated) / weight_sum
    assert_allclose(np.array(rows(actual))[:, 2], expected.ravel(), atol=1e-9)


def test_sweep_does_not_reshuffle_aggregates_to_join_means(spark, even, at_scale):
    matrix, ratings, is_rated = even
    neighbors, weights = brute_force_neighbors(spark, ratings, is_rated)
    actual = evaluation.knn_sweep(matrix, neighbors, matrix.cells, sizes=[5, 20])
    assert not any("v5_shift" in columns for columns in get_shuffle_columns(actual))

    means = ratings.sum(axis=1, keepdims=True) / is_rated.sum(axis=1, keepdims=True)
    weight_sum = np.where(weights @ is_rated > 0, weights @ is_rated, 1)
    errors = ratings - means - weights @ ((ratings - means) * is_rated) / weight_sum
    assert_allclose(
        rows(actual)[1], (20, is_rated.sum(), np.sqrt(np.mean(errors[is_rated] ** 2)))
    )
