"""Tests for serving recommendations from saved models and for releasing new models."""

from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from earshot import cli
from earshot.operators.als import AlsSettings
from earshot.operators.search import TrackIndex
from earshot.plans.answering import Recommenders, train_recommenders
from earshot.plans.lists import ListenerLists, publish_user_recommendations
from earshot.queries import evaluation_sql, factors, inputs_sql
from earshot.runtime import materialize, create_small_dataframe
from earshot.session import session_settings
from earshot.sources.datasets import read_table
from earshot.sources.partitions import BUCKET_ROWS_SETTING, LookupTable
from earshot.sources.schemas import RATINGS_SCHEMA
from tests.support import dense
from tests.support.batch import parametrize_query_results
from tests.support.failures import list_completed_writes, stop_at
from tests.support.frames import (
    CELLS_SCHEMA,
    assert_same_rows,
    opened_folders,
    build_rank_one_model,
    rows,
    run_duckdb_query,
)


def expected_neighbor_responses(data_dir, user_ids_sql):
    sql = inputs_sql.query(
        inputs_sql.CURRENT_RATINGS_CTE,
        inputs_sql.TRAIN_TEST_SPLIT_CTE,
        inputs_sql.lists("train"),
        inputs_sql.predictions_cte(),
        "names AS (SELECT track_id, arg_max(song, row_id) AS song FROM usable GROUP BY ALL)",
        f"""SELECT user_id, 'knn' AS model, rank, track_id, song, score,
                   (SELECT sqrt(avg(pow(rating - prediction, 2))) FROM predictions) AS rmse
            FROM train_lists JOIN names USING (track_id) WHERE user_id IN ({user_ids_sql})""",
    )
    return run_duckdb_query(sql, data_dir)


@parametrize_query_results(factors.train_and_answer_job, on=["sample"])
def test_knn_and_als_serve_requested_users(result, data_dir):
    user_ids_sql = "SELECT user_id FROM rec_requests"
    assert_same_rows(
        result.where("model = 'knn'"),
        expected_neighbor_responses(data_dir, user_ids_sql),
    )

    matrix = dense.matrix(dense.view(data_dir, "cells"))
    x, y, errors = dense.fit_als(matrix.ratings, dense.start(matrix.tracks))
    is_requested = np.isin(
        matrix.users, run_duckdb_query(user_ids_sql, data_dir)[0].drop_null()
    )
    top_indices = dense.top_n_columns(x @ y.T - 5 * (matrix.ratings >= 1), 1)[
        is_requested, 0
    ]
    songs = (
        dense.view(data_dir, "usable")
        .sort_values("row_id")
        .groupby("track_id")
        .song.first()
    )
    actual = rows(result.where("model = 'als'").drop("model", "rank"))
    expected = zip(
        matrix.users[is_requested], matrix.tracks[top_indices], songs.iloc[top_indices]
    )
    assert [row[:3] for row in actual] == list(expected)
    scores = (x[is_requested] * y[top_indices]).sum(axis=1)
    assert_allclose(
        [row[3:] for row in actual], [(s, errors[-1]) for s in scores], atol=1e-10
    )


def test_serves_single_user_without_retraining(spark, odd_dir, tmp_path, capsys):
    ratings = read_table(spark, odd_dir, "ratings")
    recommenders = train_recommenders(
        ratings, str(tmp_path), settings=AlsSettings(iterations=1)
    )
    writes_before = list_completed_writes(tmp_path)
    errors = run_duckdb_query(evaluation_sql.ERROR_BY_NEIGHBORS, odd_dir)
    assert_same_rows(recommenders.holdout_errors(), errors)
    assert_same_rows(
        recommenders.answer([5]).where("model = 'knn'"),
        expected_neighbor_responses(odd_dir, "5"),
    )

    cli.main(["answer", str(tmp_path), "5", "12345"])
    output = capsys.readouterr().out
    assert (output.count("knn|"), output.count("als|")) == (5, 1)
    assert "|120|" in output and "mean_rmse" in output
    assert list_completed_writes(tmp_path) == writes_before


def test_serving_reads_only_user_and_neighbor_partitions(spark, sample_dir, tmp_path):
    ratings = read_table(spark, sample_dir, "ratings")
    with session_settings(
        spark, {BUCKET_ROWS_SETTING: "100", "spark.earshot.laneRows": "400"}
    ):
        train_recommenders(ratings, str(tmp_path), settings=AlsSettings(iterations=1))
    recommenders = Recommenders.load(spark, str(tmp_path))
    tables = {
        name: LookupTable.open(spark, recommenders.manifest[name])
        for name in (
            "neighbors",
            "ratings",
            "users",
            "tracks",
            "knn_names",
            "als_names",
        )
    }
    edges = tables["neighbors"].read().toArrow().to_pandas()
    user = int(edges.groupby("user_id").size().sub(5).abs().idxmin())

    with mock.patch.object(
        TrackIndex, "of"
    ) as build_index_mock, opened_folders() as opened_paths:
        response = recommenders.answer([user])
    build_index_mock.assert_not_called()
    assert_same_rows(
        response.where("model = 'knn'"), expected_neighbor_responses(sample_dir, user)
    )
    matrix = dense.matrix(dense.view(sample_dir, "cells"))
    x, y, _ = dense.fit_als(matrix.ratings, dense.start(matrix.tracks), iterations=1)
    top_index = dense.top_n_columns(x @ y.T - 5 * (matrix.ratings >= 1), 1)[
        matrix.users == user
    ]
    assert rows(response.where("model = 'als'"), "track_id") == [
        (matrix.tracks[top_index.item()],)
    ]

    lookup_keys = {
        "neighbors": [user],
        "users": [user],
        "ratings": [user, *edges.neighbor_id[edges.user_id == user]],
        "tracks": [],
        "knn_names": [
            row.track_id for row in response.where("model = 'knn'").collect()
        ],
        "als_names": [matrix.tracks[top_index.item()]],
    }
    for name, table in tables.items():
        keys_df = create_small_dataframe(
            spark, [(key,) for key in lookup_keys[name]], f"{table.layout.key} bigint"
        )
        partitions = {
            f"{table.folder}/{part}" for part in table.layout.partitions_of(keys_df)
        }
        assert {
            path for path in opened_paths if path.startswith(table.folder)
        } == partitions
        assert len(partitions) < table.layout.n_buckets


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Return the model path, dense ratings matrix and reference factors after one ALS iteration."""
    path = str(tmp_path_factory.mktemp("models"))
    ratings = read_table(spark, sample_dir, "ratings")
    train_recommenders(ratings, path, settings=AlsSettings(iterations=1))
    matrix = dense.matrix(dense.view(sample_dir, "cells"))
    return (
        path,
        matrix,
        *dense.fit_als(matrix.ratings, dense.start(matrix.tracks), iterations=1)[:2],
    )


def test_recommendations_reflect_rating_updates_without_retraining(
    spark, sample_dir, trained
):
    path, train_matrix, x, y = trained
    updates = read_table(spark, sample_dir, "rating_updates")
    writes_before = list_completed_writes(Path(path))
    cells = dense.view(sample_dir, "updated")
    users = np.unique(cells.user_id)
    response = Recommenders.load(spark, path).answer(
        [*users.tolist(), None, -7], updates
    )
    assert list_completed_writes(Path(path)) == writes_before

    train_cte = (
        f"train AS (SELECT * FROM updated WHERE {inputs_sql.RATING_KEY_HASH} % 10 < 7)"
    )
    ctes = (
        inputs_sql.CURRENT_RATINGS_CTE,
        inputs_sql.UPDATED_RATINGS_CTE,
        train_cte,
        inputs_sql.lists("train"),
    )
    sql = inputs_sql.query(
        *ctes, "SELECT user_id, rank, track_id, score FROM train_lists"
    )
    knn_response = response.where("model = 'knn'").drop("model", "song", "rmse")
    assert_same_rows(knn_response, run_duckdb_query(sql, sample_dir))

    updated_matrix = dense.matrix(cells, users, train_matrix.tracks)
    is_folded_in = np.isin(
        users, cells.user_id[cells.updated_at.notna()]
    ) & updated_matrix.rated.any(axis=1)
    is_known = np.isin(users, train_matrix.users)
    assert (is_folded_in & ~is_known).any() and (is_known & ~is_folded_in).any()
    fold_in_factors = dense.solve_ridge(
        updated_matrix.ratings, y, 0.001 * len(train_matrix.users)
    )
    scores = (
        np.where(
            is_folded_in[:, None],
            fold_in_factors,
            dense.align_vectors(train_matrix.users, x, users),
        )
        @ y.T
    )
    top_indices = dense.top_n_columns(scores - 5 * (updated_matrix.ratings >= 1), 1)[
        :, 0
    ]
    served = np.flatnonzero(is_folded_in | is_known)
    actual = rows(response.where("model = 'als'"), "user_id", "track_id", "score")
    assert [row[:2] for row in actual] == list(
        zip(users[served], train_matrix.tracks[top_indices[served]])
    )
    assert_allclose(
        [row[2] for row in actual], scores[served, top_indices[served]], atol=1e-10
    )


def test_saved_models_predict_requested_user_track_pairs(
    spark, sample_dir, trained, capsys
):
    path, matrix, x, y = trained
    ctes = (
        inputs_sql.TRAIN_TEST_SPLIT_CTE,
        inputs_sql.neighbors("train"),
        inputs_sql.predictions_cte(),
    )
    columns = "user_id, track_id, prediction AS knn_prediction, n_raters"
    sql = inputs_sql.query(
        inputs_sql.CURRENT_RATINGS_CTE, *ctes, f"SELECT {columns} FROM predictions"
    )
    expected = run_duckdb_query(sql, sample_dir)
    pairs = spark.createDataFrame(expected)
    dirty_pairs = pairs.union(pairs).union(pairs.withColumn("track_id", F.lit(None)))
    predictions = materialize(Recommenders.load(spark, path).predict(dirty_pairs))
    assert_same_rows(predictions.drop("als_prediction"), expected)
    users, tracks, scores = zip(
        *rows(predictions, "user_id", "track_id", "als_prediction")
    )
    vectors = dense.align_vectors(matrix.users, x, users), dense.align_vectors(
        matrix.tracks, y, tracks
    )
    assert_allclose(scores, np.multiply(*vectors).sum(axis=1), atol=1e-10)

    cli.main(["predict", path, "987654321", str(tracks[0])])
    assert f"|987654321|{tracks[0]}|0.0|0|NULL|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_published_recommendations_use_fallback_and_single_partition_lookup(
    spark, tmp_path, capsys
):
    cells = [(1, 10), (2, 10), (2, 11), (3, 10), (3, 11), (3, 12)]
    records = [
        (n, f"song {track}", 1, user, track, 3) for n, (user, track) in enumerate(cells)
    ]
    ratings = create_small_dataframe(spark, records, RATINGS_SCHEMA)
    path = str(tmp_path)
    requests = create_small_dataframe(spark, [(None,), (4,), (4,)], "user_id bigint")
    model = build_rank_one_model(spark, {1: 2, 2: 0}, {10: 9, 12: -1, 13: 0.5, 14: 0})
    with session_settings(spark, {BUCKET_ROWS_SETTING: "2"}):
        publish_user_recommendations(ratings, requests, model, path)
    with stop_at("manifest", 1):
        publish_user_recommendations(ratings.limit(1), requests, model, path)

    recommendations = ListenerLists.load(spark, path)
    with opened_folders() as opened_paths:
        assert rows(recommendations.of(1).drop("user_id")) == [
            (1, 13, None, "als", 1),
            (2, 12, "song 12", "als", -2),
            (3, 11, "song 11", "popular", 2),
        ]
    assert len(opened_paths) == 1 and "/part=" in opened_paths.pop()
    assert (
        rows(recommendations.of(2), "track_id", "source") == [(12, "popular")]
        and rows(recommendations.of(3)) == []
    )
    assert rows(recommendations.of(99)) == [
        (99, *row[1:]) for row in rows(recommendations.of(4))
    ]
    cli.main(["lookup", path, "99"])
    assert capsys.readouterr().out.count("popular") == 3


@parametrize_query_results(factors.release_model_job, on=["sample"])
def test_release_compares_models_by_hits_on_new_ratings(result, data_dir):
    cells = dense.view(data_dir, "cells")
    updated_cells = dense.view(data_dir, "updated")
    targets = updated_cells[updated_cells.old_rating.isna()]
    train_matrix = dense.matrix(cells)
    x, y, _ = dense.fit_als(train_matrix.ratings, dense.start(train_matrix.tracks))
    saved_factors = [
        dense.load_saved_vectors(data_dir, side) for side in ("user", "track")
    ]

    metrics = []
    for (users, x), (tracks, y) in [
        (train_matrix.users, x),
        (train_matrix.tracks, y),
    ], saved_factors:
        is_rated, is_target = (
            dense.matrix(pdf, users, tracks).rated for pdf in (cells, targets)
        )
        top_indices = dense.top_n_columns(np.where(is_rated, -np.inf, x @ y.T), 5)
        metrics.append(
            (
                len(targets),
                is_target.sum(),
                np.take_along_axis(is_target, top_indices, 1).sum(),
            )
        )
    is_promoted = metrics[0][2] > metrics[1][2]
    assert rows(result) == [
        ("candidate", *metrics[0], is_promoted),
        ("saved", *metrics[1], not is_promoted),
    ]
