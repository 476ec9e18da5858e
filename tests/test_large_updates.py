"""Tests for results and shuffle counts of batches that update most of a stored table."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from earshot.plans.stores import PlayCountStore
from earshot.runtime import create_small_dataframe
from earshot.session import session_settings
from earshot.sources.table import KeyedTable
from earshot.streaming import serving
from tests.support.frames import get_executed_plan, rows


def count_shuffles_in_last_save(write_fn):
    original_save = DataFrameWriter.save
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=original_save
    ) as save_spy:
        write_fn()
    return get_executed_plan(save_spy.call_args.args[0]._df).count("- Exchange ")


def test_upsert_uses_one_shuffle(spark, at_scale, tmp_path):
    schema = "id int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.write(
        create_small_dataframe(spark, [(1, "a"), (2, "b"), (None, "c")], schema), 0
    )
    changes = create_small_dataframe(spark, [(2, "x"), (3, "y"), (None, "z")], schema)
    assert count_shuffles_in_last_save(lambda: table.write(changes, 1)) == 1
    assert rows(table.read()) == [
        (None, "c"),
        (None, "z"),
        (1, "a"),
        (2, "x"),
        (3, "y"),
    ]


def test_large_request_batch_skips_rating_lookup_and_returns_same_responses(
    spark, tmp_path
):
    cells = spark.range(400).selectExpr(
        "id DIV 20 user_id", "id % 20 track_id", "hash(id) draw"
    )
    ratings = cells.where("draw % 7 != 0").selectExpr(
        "*", "1 + pmod(draw, 5) AS rating"
    )
    server = serving.LiveNeighborServer(ratings, str(tmp_path))
    requests = spark.range(3).selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ '2024-07-01' AS requested_at",
        "id AS user_id",
    )
    with mock.patch.object(
        server.audiences, "read", wraps=server.audiences.read
    ) as read_spy:
        server._answer(requests, 1)
        assert not read_spy.called
        with mock.patch.object(serving, "_RATINGS_PER_ASKER", 1):
            server._answer(requests, 2)
        assert read_spy.called
    responses = rows(server.answers.written(1))
    assert len(responses) > 3 and [row[:-1] for row in responses] == [
        row[:-1] for row in rows(server.answers.written(2))
    ]


COUNTS_SCHEMA = "user_key string, track_key string, song string, play_count long"


def test_play_counts_are_aggregated_rated_and_written_in_one_shuffle(
    spark, at_scale, tmp_path
):
    store = PlayCountStore(spark, str(tmp_path))
    first_batch = [("a", "x", "X", 1), ("a", "y", "Y", 2), ("b", "x", "X", 4)]
    store.add(create_small_dataframe(spark, first_batch, COUNTS_SCHEMA), 0)
    second_batch = create_small_dataframe(spark, [("a", "z", "Z", 11)], COUNTS_SCHEMA)
    assert count_shuffles_in_last_save(lambda: store.add(second_batch, 1)) == 1

    table = PlayCountStore(spark, str(tmp_path)).table
    changed = [("a", "y", "Y", 2, 5, 1), ("a", "z", "Z", 11, None, 5)]
    unchanged = [("a", "x", "X", 1, None, 1), ("b", "x", "X", 4, None, 3)]
    assert rows(table.changes()) == changed
    assert rows(table.read()) == sorted(changed + unchanged)
    assert not list(tmp_path.glob("ratings/rows/*/changes"))


def test_salted_user_is_rated_using_min_and_max_across_salt_buckets(spark, tmp_path):
    store = PlayCountStore(spark, str(tmp_path))
    counts = [("a", f"t{n:03}", "T", n) for n in range(1, 102)]
    with session_settings(spark, {"spark.earshot.laneRows": "1"}):
        for batch_id in range(2):
            store.add(create_small_dataframe(spark, counts, COUNTS_SCHEMA), batch_id)
    expected = [(2 * n, max(1, -(-(n - 1) // 20))) for n in range(1, 102)]
    assert rows(store.table.read(), "play_count", "rating") == expected
