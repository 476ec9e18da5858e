"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from earshot.operators.factors import als_predict
from earshot.operators.matrix import SparseMatrix
from earshot.operators.plays import bin_play_counts
from earshot.operators.similarity import similar_pairs
from earshot.operators.skew import HotKeys, Sizing, tiled
from earshot.queries import evaluation, factors, neighbors, preparation, ratings
from earshot.runtime import materialize, create_small_dataframe
from earshot.session import session_settings
from tests.support.frames import get_executed_plan, build_rank_one_model, rows

AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(scope="module")
def one_hot_listener(spark):
    """Return skewed ratings in which user 0 accounts for a third of all rows."""
    cells = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 10) AS user_id",
        "id AS track_id",
        "int(1 + id % 5) AS rating",
    )
    return materialize(cells)


@pytest.mark.parametrize(
    "query",
    [
        neighbors.co_ratings,
        neighbors.knn_predict,
        neighbors.knn_recommend_unseen,
        neighbors.popular_fallback,
        evaluation.genre_agreement_als,
        ratings.validate_ratings,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_dir, at_scale, query
):
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        plan = get_executed_plan(query(spark, odd_dir))
    for call in write_spy.call_args_list:
        plan += call.args[0]._df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        counts_plan = get_executed_plan(preparation.play_counts(spark, odd_dir))
        predict_plan = get_executed_plan(factors.als_predict(spark, odd_dir))
    assert "played_at" not in counts_plan and "IsNotNull(user_key)" in counts_plan
    assert "song" not in predict_plan and "IsNotNull(rating)" in predict_plan


def test_hot_key_joins_use_skew_join_optimization(spark, one_hot_listener, at_scale):
    counts = one_hot_listener.withColumnRenamed("rating", "play_count")
    model = build_rank_one_model(spark, {0: 1, 1: 1}, {0: 1})
    with session_settings(spark, AGGRESSIVE_SKEW_SETTINGS):
        assert "skew=true" in get_executed_plan(bin_play_counts(counts, "user_id"))
        assert "skew=true" in get_executed_plan(als_predict(model, one_hot_listener))


def test_salting_limits_hot_key_rows_per_bucket(one_hot_listener):
    matrix = SparseMatrix.of(one_hot_listener)
    hot_keys = matrix.rows.hot
    assert (
        rows(hot_keys.counts, "user_id") == [(0,)] and matrix.columns.hot.counts is None
    )
    bucket_counts = (
        hot_keys.salt(matrix.cells, by="track_id").groupBy(*hot_keys.columns).count()
    )
    assert rows(bucket_counts, "count")[-1][0] < 1.1 * matrix.sizing.lane_rows


def test_salting_spreads_hot_key_across_partitions(spark, one_hot_listener, at_scale):
    matrix = SparseMatrix.of(one_hot_listener)
    hot_keys = matrix.rows.hot
    bucket_counts = (
        hot_keys.salt(matrix.cells, by="track_id").groupBy(*hot_keys.columns).count()
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = rows(
            bucket_counts.groupBy(F.spark_partition_id()).sum("count"), "sum(count)"
        )
    assert partition_sizes[-1][0] < matrix.n_cells / 6


def test_salt_bucket_size_grows_on_large_input_to_limit_salted_keys(spark):
    counts = create_small_dataframe(
        spark, [(1, 5000), (2, 2_500_000)], "track_id bigint, n_rows bigint"
    )
    hot_keys = HotKeys("track_id", lane_rows=2048, total_rows=10**12, counts=counts)
    assert rows(hot_keys.replicate(counts.select("track_id"))) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_tiled_join_produces_each_pair_once_with_bounded_tile_size(spark):
    group = spark.range(200).selectExpr("id", "200 AS n_left", "200 AS n_right")
    left, right = tiled(group, group, "id", side=20)
    joined = left.join(
        right.withColumnRenamed("id", "other"), ["tile_row", "tile_column"]
    )
    assert joined.count() == joined.select("id", "other").distinct().count() == 200**2
    assert max(rows(left.groupBy("tile_row", "tile_column").count(), "count"))[0] < 40


def test_similar_pairs_avoids_self_join_on_track_rated_by_all_users(spark):
    """Pairing all 200,000 users would produce twenty billion rows."""
    hot_track_ratings = spark.range(200_000).selectExpr(
        "id AS user_id", "0L AS track_id", "1 AS rating"
    )
    shared_ratings = spark.range(18).selectExpr("id % 2", "1 + id DIV 2", "1")
    pairs = similar_pairs(SparseMatrix.of(hot_track_ratings.union(shared_ratings)))
    assert rows(pairs) == [(0, 1, pytest.approx(1), 10)]


def test_co_ratings_are_aggregated_without_shuffle_after_explode(spark, odd_dir):
    with session_settings(spark, {"spark.earshot.broadcastBytes": "0"}):
        plan = get_executed_plan(neighbors.user_similarity(spark, odd_dir))
    assert "Exchange" not in plan[: plan.index("posexplode")]


def test_broadcast_decision_and_task_count_depend_on_data_size():
    limits = Sizing(lane_rows=10, broadcast_bytes=1000, task_rows=10**6, cores=8)
    assert limits.can_broadcast(25, 40) and not limits.can_broadcast(26, 40)
    assert [limits.tasks(n) for n in (0, 10**6, 10**9)] == [2, 8, 1000]
