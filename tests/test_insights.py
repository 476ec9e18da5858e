"""Test approximate statistics, user segments and genre inference against exact results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators.genres import genre_accuracy
from earshot.operators.matrix import SparseMatrix
from earshot.operators.segments import assign_communities, cluster_users
from earshot.operators.spectrum import singular_values
from earshot.queries import inputs, inputs_sql, insights
from earshot.runtime import create_small_dataframe
from earshot.sources.versions import read_published
from tests.support import dense
from tests.support.batch import parametrize_query_results
from tests.support.frames import CELLS_SCHEMA, rows, run_duckdb_query


def load_keyed_plays(data_dir):
    sql = """
        SELECT user_key, track_key, coalesce(strftime(played_at, '%Y-%m'), 'unknown') AS period
        FROM plays"""
    return run_duckdb_query(sql, data_dir).to_pandas().dropna()


@parametrize_query_results(insights.approx_dataset_stats)
def test_approx_dataset_stats(result, data_dir):
    plays = load_keyed_plays(data_dir)
    plays_by_period = {"all": plays, **dict(list(plays.groupby("period")))}
    actual = rows(result)
    assert [row[0] for row in actual] == sorted(plays_by_period)
    for period, n_plays, *estimates in actual:
        keys = plays_by_period[period][["user_key", "track_key"]]
        assert n_plays == len(keys)
        exact = [*keys.nunique(), len(keys.drop_duplicates())]
        assert estimates == pytest.approx(exact, rel=0.03)


@parametrize_query_results(insights.approx_track_audience)
def test_approx_track_audience(result, data_dir):
    exact = (
        load_keyed_plays(data_dir)
        .groupby("track_key")
        .user_key.agg(["size", "nunique"])
    )
    keys, n_plays, n_listeners = zip(*rows(result))
    assert (list(keys), list(n_plays)) == (list(exact.index), list(exact["size"]))
    assert_allclose(n_listeners, exact["nunique"], rtol=0.03)


@parametrize_query_results(insights.approx_play_count_quantiles)
def test_approx_play_count_quantiles(result, data_dir):
    play_counts = load_keyed_plays(data_dir).groupby(["user_key", "track_key"]).size()
    measures = {
        "plays_per_cell": play_counts,
        "tracks_per_user": play_counts.groupby("user_key").size(),
        "users_per_track": play_counts.groupby("track_key").size(),
    }
    actual = rows(result)
    assert [row[:2] for row in actual] == [
        (m, p) for m in measures for p in (25, 50, 75, 90, 99)
    ]
    for measure, percentile, n, value in actual:
        values = measures[measure]
        tolerance = 0.002 * n + 1
        assert n == len(values) and (values == value).any()
        min_rank = (values < value).sum() + 1
        max_rank = (values <= value).sum()
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


@parametrize_query_results(insights.rating_matrix_spectrum)
def test_singular_values_match_reference(result, data_dir):
    ratings = dense.matrix(dense.view(data_dir, "cells")).ratings
    exact = np.sqrt(np.linalg.eigvalsh(ratings @ ratings.T)[::-1][:15])
    components, values = zip(*rows(result))
    assert list(components) == list(range(1, 16))
    assert list(values) == sorted(values, reverse=True)
    assert_allclose(values, exact, rtol=0.025)


@pytest.mark.parametrize("scale", [0, 1])
def test_singular_values_of_low_rank_matrix(spark, scale):
    ratings = scale * np.kron([[5, 0], [0, 1]], np.ones((3, 4), dtype=int))
    cells = [(*index, int(rating)) for index, rating in np.ndenumerate(ratings)]
    actual = rows(
        singular_values(
            SparseMatrix.of(create_small_dataframe(spark, cells, CELLS_SCHEMA))
        )
    )
    assert_allclose(
        [value for _, value in actual], np.linalg.svdvals(ratings), atol=1e-7
    )


def test_communities_match_connected_components_with_long_paths(spark):
    ids = np.random.default_rng(3).permutation(200).tolist()
    chain = ids[:150]
    star = ids[150:199]
    isolated = ids[199:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    actual = assign_communities(
        create_small_dataframe(spark, [(i,) for i in ids], "user_id bigint"),
        create_small_dataframe(
            spark, [sorted(edge) for edge in edges], "a bigint, b bigint"
        ),
    )
    groups = chain, star, isolated
    assert rows(actual) == sorted(
        (i, min(group), len(group)) for group in groups for i in group
    )


@parametrize_query_results(insights.taste_clusters)
def test_taste_clusters_are_compact(result, data_dir):
    users, x = dense.load_saved_vectors(data_dir, "user")
    users, x = users[x.any(axis=1)], x[x.any(axis=1)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    actual_users, clusters = map(np.array, zip(*rows(result)))
    assert list(actual_users) == list(users) and set(clusters) == set(range(10))

    centroids = np.array([x[clusters == cluster].mean(axis=0) for cluster in range(10)])
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert np.sum((x - centroids[clusters]) ** 2) <= 0.75 * np.sum(
        (x - x.mean(axis=0)) ** 2
    )


def split_tagged_tracks(data_dir):
    hash_expr = inputs_sql.md5_hash32_sql("'42:' || track_id")
    sql = f"""
        SELECT track_id, {hash_expr} % 10 < 7 AS may_train,
               coalesce(list(DISTINCT lower(trim(genre))) FILTER (trim(genre) != ''), []) AS genres
        FROM track_vectors LEFT JOIN track_genres USING (track_id) GROUP BY track_id"""
    tracks = run_duckdb_query(
        inputs_sql.query(inputs_sql.FACTOR_VECTORS_CTE, sql), data_dir
    ).to_pandas()
    tracks["tagged"] = tracks.genres.map(len) > 0
    is_training = tracks.tagged & tracks.may_train
    return tracks[is_training], tracks[~is_training].sort_values("track_id")


@parametrize_query_results(insights.infer_track_genres, on=["odd"])
def test_untagged_and_held_out_tracks_get_genre_from_training_set(result, data_dir):
    train_tracks, target_tracks = split_tagged_tracks(data_dir)
    actual = rows(result)
    assert [row[:2] for row in actual] == list(
        zip(target_tracks.track_id, target_tracks.tagged)
    )
    assert {row[2] for row in actual} <= set(train_tracks.genres.explode())


@parametrize_query_results(insights.infer_track_genres, on=["sample"])
def test_inferred_genres_beat_majority_class_baseline(spark, result, data_dir):
    train_tracks, target_tracks = split_tagged_tracks(data_dir)
    held_out = target_tracks[target_tracks.tagged]
    majority_genre = train_tracks.genres.explode().mode()[0]
    predictions = [genre for _, _, genre in rows(result.where("held_out"))]

    accuracy = np.mean(
        [predicted in genres for predicted, genres in zip(predictions, held_out.genres)]
    )
    assert (
        accuracy
        >= np.mean([majority_genre in genres for genres in held_out.genres]) + 0.4
    )
    accuracy_df = genre_accuracy(result, inputs.genres(spark, data_dir))
    assert rows(accuracy_df) == [(len(held_out), pytest.approx(accuracy))]


def test_published_centroids_match_cluster_means(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(insights, "new_folder", lambda *_: str(tmp_path))
    assignments = dict(rows(insights.taste_clusters(spark, odd_dir)))
    x = dense.align_vectors(*dense.load_saved_vectors(odd_dir, "user"), assignments)
    x, clusters = x / np.linalg.norm(x, axis=1, keepdims=True), np.array(
        [*assignments.values()]
    )
    centroids = [centroid for _, centroid in rows(read_published(spark, str(tmp_path)))]
    assert_allclose(
        centroids, [x[clusters == n].mean(axis=0) for n in range(10)], atol=1e-3
    )


def test_non_convergence_raises_runtime_error(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        singular_values(inputs.load_rating_matrix(spark, sample_dir), max_iterations=1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_users(
            inputs.load_current_model(spark, sample_dir).users, 15, max_iterations=1
        )
