"""Tests for vector search against brute-force scoring of every pair."""

import math
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose

from earshot.functions.batches import top_k_per_row, normalize_rows
from earshot.operators import search
from earshot.operators.factors import als_recommend
from earshot.operators.search import (
    TrackIndex,
    max_inner_product_search,
    approx_cosine_neighbors,
)
from earshot.queries import factors
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from tests.support import dense, odd_tables
from tests.support.batch import parametrize_query_results
from tests.support.frames import CELLS_SCHEMA, rows, vectors


def generate_catalogues():
    rng = np.random.default_rng(1)
    long_tailed = rng.normal(size=(600, 4)) * rng.lognormal(size=(600, 1))
    return {
        "long-tailed lengths": long_tailed,
        "equal lengths": normalize_rows(long_tailed)[0],
        "many equal vectors": rng.integers(-1, 2, size=(600, 4)).astype(float),
        "a third are copies": np.vstack(
            [long_tailed[:400], np.tile(10 * long_tailed[:1], (200, 1))]
        ),
        "all in one direction": np.abs(long_tailed),
        "vanishing": 1e-13 * long_tailed,
    }


@pytest.mark.parametrize("catalogue", generate_catalogues())
@pytest.mark.parametrize("penalty", [5.0, math.inf])
def test_max_inner_product_search_matches_brute_force(
    spark, at_scale, catalogue, penalty
):
    rng = np.random.default_rng(2)
    y = generate_catalogues()[catalogue]
    x = np.vstack([np.zeros(4), -np.ones(4), np.round(rng.normal(size=(448, 4)), 1)])
    seen = rng.random((len(x), len(y))) < 0.02
    seen[0, :40], seen[2], seen[3, 2:] = True, True, True

    actual = max_inner_product_search(
        vectors(spark, "user_id", range(len(x)), x),
        vectors(spark, "track_id", range(len(y)), y),
        length=4,
        n=3,
        seen=create_small_dataframe(
            spark, np.argwhere(seen).tolist(), "user_id bigint, track_id bigint"
        ),
        penalty=penalty,
    )

    penalized_scores = np.where(seen, x @ y.T - penalty, x @ y.T)
    expected = [
        (user, rank, track, x[user] @ y[track], seen[user, track])
        for user, top_tracks in enumerate(dense.top_n_columns(penalized_scores, 3))
        for rank, track in enumerate(top_tracks, start=1)
        if penalized_scores[user, track] > -math.inf
    ]
    assert_allclose(rows(actual), expected, atol=1e-12)


@pytest.fixture(scope="module")
def equally_long(spark):
    """Return unit-norm query vectors, unit-norm track vectors and an index of the tracks.

    The first few factors account for most of the variance.
    """
    rng = np.random.default_rng(3)
    x, y = (
        normalize_rows(rng.normal(size=(n, 8)) / 2 ** np.arange(8))[0]
        for n in (100, 20_000)
    )
    return (
        x,
        y,
        TrackIndex.of(vectors(spark, "track_id", range(len(y)), y), 8, shard_rows=48),
    )


def test_coordinate_bounds_prune_more_cells_than_angular_bounds(equally_long):
    x, y, index = equally_long
    cells = index.others.cells
    max_scores = (x @ y.T).max(axis=1)
    bounds, angular_bounds = (
        cells.highest_scores(x, max_scores + offset, 1.0)
        for offset in (-math.inf, math.inf)
    )
    track_ids, cell_indices = np.array(
        rows(index.others.members, "track_id", "place")
    ).T
    assert (x @ y[track_ids].T <= bounds[:, cell_indices]).all()
    assert np.sum(bounds >= max_scores[:, None]) < 0.9 * np.sum(
        angular_bounds >= max_scores[:, None]
    )


def test_probing_best_cell_first_reduces_probe_count(spark, equally_long, monkeypatch):
    x, y, index = equally_long
    users = vectors(spark, "user_id", range(len(x)), x)
    empty_df = create_small_dataframe(spark, [], CELLS_SCHEMA)
    n_probes = []
    for shard_limit in 8, math.inf:
        monkeypatch.setattr(search, "_SHARDS_AT_ONCE", shard_limit)
        with mock.patch.object(search, "_probes", wraps=search._probes) as probes_spy:
            actual = rows(
                max_inner_product_search(users, index, 8, 1, empty_df, 5.0),
                "user_id",
                "track_id",
            )
        assert actual == list(enumerate(dense.top_n_columns(x @ y.T, 1).ravel()))
        n_probes.append(
            sum(
                search._probes(*call.args).count() for call in probes_spy.call_args_list
            )
        )
    assert n_probes[0] < 0.7 * n_probes[1]


@parametrize_query_results(factors.approx_als_recommend)
def test_approx_als_recommend_meets_recall_target(result, data_dir):
    (users, x), (tracks, y) = (
        dense.load_saved_vectors(data_dir, side) for side in ("user", "track")
    )
    is_rated = dense.matrix(dense.view(data_dir, "cells"), users, tracks).rated
    scores = np.where(is_rated, -np.inf, x @ y.T)
    actual = result.toArrow().to_pandas()
    assert_min_recall(actual, scores, users, tracks, n=5, share=0.95)


@parametrize_query_results(factors.approx_similar_tracks)
def test_approx_similar_tracks_meets_recall_target(result, data_dir):
    tracks, y = dense.load_saved_vectors(data_dir, "track")
    tracks = tracks[y.any(axis=1)]
    y = y[y.any(axis=1)]
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosines = y @ y.T
    np.fill_diagonal(cosines, -np.inf)
    actual = result.toArrow().to_pandas()
    assert_min_recall(actual, cosines, tracks, tracks, n=10, share=0.9)


def test_approx_cosine_neighbors_meets_recall_target_on_unclustered_vectors(spark):
    ids = np.arange(5000)
    y = normalize_rows(np.random.default_rng(6).normal(size=(5000, 15)))[0]
    cosines = y @ y.T
    np.fill_diagonal(cosines, -np.inf)
    tracks = vectors(spark, "track_id", ids, y)
    actual = approx_cosine_neighbors(tracks, tracks, length=15, n=10).drop("rank")
    assert_min_recall(actual.toArrow().to_pandas(), cosines, ids, ids, n=10, share=0.9)


def test_approx_als_recommend_meets_recall_target_on_equal_norm_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 15))
    y = normalize_rows(rng.normal(size=(20_000, 15)))[0]
    tables = {
        "user_factors": enumerate(x.tolist()),
        "track_factors": enumerate(y.tolist()),
    }
    actual = factors.approx_als_recommend(spark, odd_tables.write(tables, tmp_path))
    ids = np.arange(len(x)), np.arange(len(y))
    assert_min_recall(actual.toArrow().to_pandas(), x @ y.T, *ids, n=5, share=0.95)


@parametrize_query_results(
    factors.approx_als_recommend, factors.approx_similar_tracks, on=["sample"]
)
def test_approx_search_results_are_independent_of_plan(spark, result, query, data_dir):
    with session_settings(spark, {"spark.earshot.laneRows": "5"}):
        rerun = query(spark, data_dir)
        assert rows(rerun, *rerun.columns[:2]) == rows(result, *rerun.columns[:2])


def assert_min_recall(actual, scores, row_ids, column_ids, n, share):
    row, column, score = (actual[name] for name in actual.columns)
    row = np.searchsorted(row_ids, row)
    column = np.searchsorted(column_ids, column)
    assert len(set(zip(row, column))) == len(actual)
    expected_counts = np.minimum(n, np.isfinite(scores).sum(axis=1))
    assert list(np.bincount(row, minlength=len(row_ids))) == list(expected_counts)
    assert_allclose(score, scores[row, column], atol=1e-10)
    assert np.mean(score >= np.partition(scores, -n)[row, -n] - 1e-9) >= share


def test_duplicate_vectors_are_not_compared_pairwise(spark):
    tracks = spark.range(60_000).selectExpr(
        "id AS track_id", "array(1D, 2D) AS features"
    )
    actual = (
        approx_cosine_neighbors(tracks, tracks, length=2, n=2)
        .groupBy("neighbor_id")
        .count()
    )
    assert rows(actual) == [(0, 59_999), (1, 59_999), (2, 2)]


def test_small_catalogue_returns_all_other_nonzero_tracks(spark):
    tracks = vectors(
        spark, "track_id", [1, 2, 3, 4], [[1e200, 0], [1e-200, 0], [0, -1], [0, 0]]
    )
    actual = rows(approx_cosine_neighbors(tracks, tracks, length=2, n=10).drop("rank"))
    assert actual == [(1, 2, 1), (1, 3, 0), (2, 1, 1), (2, 3, 0), (3, 1, 0), (3, 2, 0)]


@settings(deadline=None, database=None)
@given(
    scores=arrays(float, (4, 6), elements=st.sampled_from([-math.inf, 0.0, 1.0, 2.0])),
    k=arrays(int, 4, elements=st.integers(1, 8)),
    min_score=arrays(float, 4, elements=st.sampled_from([-math.inf, 1.0, 3.0])),
)
def test_top_k_per_row_matches_stable_sort(scores, k, min_score):
    actual_rows, actual_columns = top_k_per_row(scores.copy(), k, min_score)
    for row, values in enumerate(scores):
        order = np.argsort(-values, kind="stable")
        eligible = [
            c for c in order if values[c] >= min_score[row] and values[c] > -math.inf
        ]
        assert list(actual_columns[actual_rows == row]) == eligible[: k[row]]
