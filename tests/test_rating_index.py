"""Tests for indexed neighbor lookup and updates against brute force, and for partition pruning."""

from datetime import datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose

from earshot.operators.rating_index import RatingIndex
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from earshot.sources.partitions import BUCKET_ROWS_SETTING
from earshot.sources.schemas import RATING_UPDATES_SCHEMA
from tests.support.frames import opened_folders, rows
from tests.test_similarity_join import brute_force_top_k, to_sparse_matrix, listeners


def create_updates_df(spark, *updates):
    """Create rating updates from (day of month, user_id, track_id, rating) tuples."""
    records = [
        (n, datetime(2024, 7, day), *cell) for n, (day, *cell) in enumerate(updates)
    ]
    return create_small_dataframe(spark, records, RATING_UPDATES_SCHEMA)


@pytest.fixture(scope="module")
def markets(spark, tmp_path_factory):
    """Return a rating index, its dense ratings matrix and a mask of the rated entries.

    All users rate four popular tracks. Each cluster of ten users shares ten more tracks and
    rates most of them.
    """
    rng = np.random.default_rng(1)
    same_cluster = np.arange(600)[:, None] // 10 == np.arange(600) // 10
    is_rated = np.hstack(
        [np.ones((600, 4), dtype=bool), same_cluster & (rng.random((600, 600)) < 0.78)]
    )
    ratings = is_rated * rng.integers(1, 6, is_rated.shape)
    path = str(tmp_path_factory.mktemp("index"))
    with session_settings(spark, {BUCKET_ROWS_SETTING: "240"}):
        metadata = RatingIndex.write(
            to_sparse_matrix(spark, ratings, is_rated).cells, path
        ).record()
    return RatingIndex.open(spark, metadata), ratings, is_rated


def test_single_user_lookup_skips_popular_track_partitions(spark, markets):
    index, ratings, is_rated = markets
    all_neighbors = brute_force_top_k(ratings, is_rated, 200)
    # Pick a user with a neighbor at exactly the minimum number of co-rated tracks.
    user = next(int(row[0]) for row in all_neighbors if row[-1] == 10)
    with opened_folders() as opened_paths:
        matrix, actual = index.neighborhoods(listeners(spark, [user]))
    expected = [row for row in all_neighbors if row[0] == user]
    assert_allclose(rows(actual), expected)
    assert matrix.rows.size == 1 + len(expected)

    lookup_keys = {
        "track_id": 4 + np.flatnonzero(is_rated[user, 4:]),
        "user_id": [user, *(row[2] for row in expected)],
    }
    for table in index.by_track, index.by_user:
        key = table.layout.key
        keys_df = create_small_dataframe(
            spark, [(int(value),) for value in lookup_keys[key]], f"{key} bigint"
        )
        partitions = {
            f"{table.folder}/{part}" for part in table.layout.partitions_of(keys_df)
        }
        assert {
            path for path in opened_paths if path.startswith(table.folder)
        } == partitions
        assert len(partitions) < table.layout.n_buckets / 2


def test_neighbors_after_updates_match_full_recompute(spark, markets, either_plan):
    index, ratings, is_rated = markets
    ratings, is_rated = (np.pad(values, (0, 12)) for values in (ratings, is_rated))
    new_user_ratings = [(600, track, 2) for track in range(14)]
    new_track_ratings = [
        (user, track, 3) for user in (20, 599) for track in range(604, 610)
    ]
    changes = [*new_user_ratings, *new_track_ratings, (1, 0, 0), (2, 5, 5)]
    for user, track, rating in changes:
        ratings[user, track], is_rated[user, track] = rating, True
    first_batch = create_updates_df(
        spark, *((9, *change) for change in changes), (9, None, 1, 1), (10, 1, 0, None)
    )
    late_batch = create_updates_df(spark, (3, 1, 0, 4), (3, 2, 5, 1))

    user_ids = [0, 1, 20, 345, 600]
    users_df = listeners(spark, [*user_ids, 0, None, 9999])
    _, actual = index.after(first_batch).after(late_batch).neighborhoods(users_df)
    expected = [
        row for row in brute_force_top_k(ratings, is_rated, 200) if row[0] in user_ids
    ]
    assert_allclose(rows(actual), expected)
    assert (20, 599) in [(row[0], row[2]) for row in expected] and expected[-1][
        0
    ] == 600
