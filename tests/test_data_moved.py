"""Test data movement and correctness for steps whose shuffles must not exceed their input size."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from earshot.operators import matrix, plays, ratings
from earshot.queries import inputs
from earshot.runtime import materialize
from earshot.session import session_settings
from tests.support.frames import rows

N_TASKS = 8


@pytest.fixture
def many_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, settings | {"spark.sql.shuffle.partitions": str(N_TASKS)}
    ):
        yield


@pytest.fixture(scope="module")
def rated(spark):
    """Return 30 ratings for each of 50 users; later rows supersede the first 200."""
    return spark.range(1700, numPartitions=2).selectExpr(
        "id AS row_id",
        "'song ' || id AS song",
        "1L AS play_count",
        "id % 50 AS user_id",
        "id DIV 50 % 30 AS track_id",
        "int(id % 7) AS rating",
    )


def assert_histories_colocated(df):
    user_files = df.select("user_id", F.input_file_name()).distinct()
    assert user_files.count() < 50 + N_TASKS


def test_range_partitioning_colocates_user_histories(rated, many_tasks):
    partitioned_df = materialize(ratings.range_partition_ratings(rated))
    assert rows(partitioned_df) == rows(ratings.current_ratings(rated))
    assert_histories_colocated(partitioned_df)


def test_single_pass_returns_first_and_last_track_names(rated):
    names = ratings.first_and_last_names(rated)
    for keep in "first", "last":
        assert rows(names, "track_id", keep) == rows(ratings.track_names(rated, keep))


def test_hot_key_counts_do_not_rescan_matrix_cells(rated, at_scale):
    cells = ratings.current_ratings(rated)
    with mock.patch.object(matrix, "materialize", wraps=materialize) as materialize_spy:
        sparse_matrix = matrix.SparseMatrix.of(cells)
    assert rows(sparse_matrix.rows.hot.counts) == [(user, 30) for user in range(50)]
    (hot_keys,) = materialize_spy.call_args.args
    assert set(hot_keys.inputFiles()).isdisjoint(sparse_matrix.cells.inputFiles())


def test_train_and_test_splits_are_partitioned_by_user(
    spark, rated, many_tasks, tmp_path
):
    rated.write.parquet(f"{tmp_path}/ratings.parquet")
    train, test = inputs.load_holdout_split(spark, str(tmp_path))
    expected = ratings.split_ratings(ratings.current_ratings(rated))
    for actual_df, expected_df in zip((train.cells, test), expected):
        assert rows(actual_df) == rows(expected_df)
        assert_histories_colocated(actual_df)


def test_attaching_ids_keeps_user_histories_colocated(rated, at_scale, many_tasks):
    counts = ratings.current_ratings(rated).selectExpr(
        "'u' || user_id AS user_key",
        "'t' || track_id AS track_key",
        "rating + 1L AS play_count",
    )
    ids = plays.encode_ids(plays.distinct_keys(counts))
    two_step_df = materialize(plays.attach_ids(plays.bin_play_counts(counts), ids))
    single_step_df = materialize(plays.rate_with_ids(counts, ids))
    assert rows(single_step_df) == rows(two_step_df, "user_id", "track_id", "rating")
    assert_histories_colocated(two_step_df)
    assert_histories_colocated(single_step_df)


def test_ids_are_read_from_single_materialized_copy(rated, many_tasks):
    keys = rated.selectExpr(
        "'u' || user_id AS user_key", "'t' || track_id AS track_key"
    )
    ids = plays.materialize_ids(keys)
    assert len({path.rsplit("/", 1)[0] for path in ids.inputFiles()}) == 1
    assert rows(ids) == rows(plays.encode_ids(plays.distinct_keys(keys)))
