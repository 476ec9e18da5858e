"""Tests for versioned tables and the shared storage used for intermediate results."""

import pathlib
from contextlib import ExitStack
from datetime import date
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from earshot.runtime import (
    run_in_parallel,
    materialize,
    scratch_scope,
    get_shared_dir,
    create_small_dataframe,
)
from earshot.session import session_settings
from earshot.sources import filesystem
from earshot.sources.partitions import BUCKET_ROWS_SETTING, LookupTable
from earshot.sources.table import (
    BUCKETS_SETTING,
    DeduplicatedTable,
    AppendOnlyTable,
    KeyedTable,
)
from earshot.sources.versions import (
    publish,
    publish_record,
    read_published,
    read_record,
)
from tests.support.failures import stop_at
from tests.support.frames import opened_folders, rows

SCHEMA = "id int, value string"


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_dataframe(spark, list(records), SCHEMA)


def test_uncommitted_version_is_never_read(spark, frame, tmp_path):
    path = f"{tmp_path}/table"
    publish(frame((1, "old")), path)
    with stop_at("table", 1):
        publish(frame((1, "half")), path)
    assert rows(read_published(spark, path)) == [(1, "old")]
    publish(frame((2, "new")), path)
    assert rows(read_published(spark, path)) == [(2, "new")]


def test_publish_preserves_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish(frame((1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_record_returns_latest_published_record(spark, tmp_path):
    assert read_record(spark, f"{tmp_path}/report") is None
    for record in ({"n": 1}, {"n": 2, "name": "Zoë"}):
        publish_record(spark, f"{tmp_path}/report", record)
    assert read_record(spark, f"{tmp_path}/report") == record


def test_append_is_idempotent_per_step(spark, frame, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    for step, value in [(1, "a"), (2, "b"), (2, "again")]:
        table.write(frame((1, value)), step)
    assert rows(table.read()) == [(1, "a"), (1, "b")]


@pytest.mark.parametrize("buckets", ["1", "5"])
def test_upsert_is_atomic_and_idempotent(spark, frame, tmp_path, buckets):
    def open_table():
        return KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["id"])

    with session_settings(spark, {BUCKETS_SETTING: buckets}):
        open_table().write(frame((1, "a"), (2, "b"), (3, "c")), 0)
    open_table().write(frame((2, None)), 1)
    with stop_at("table", 2):
        open_table().write(frame((3, "lost")), 2)
    assert rows(open_table().read()) == [(1, "a"), (2, None), (3, "c")]

    for changes_df in frame((1, "z"), (4, "d")), frame((3, "again")):
        assert rows(open_table().write(changes_df, 2, note=[7])) == [(1, "z"), (4, "d")]
    table = open_table()
    assert rows(table.read()) == [
        (1, "z"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ] and table.note() == [7]
    assert rows(table.read(matching=frame((1, ""), (5, "")).select("id"))) == [(1, "z")]
    table.write(frame((9, "only")), 3, replace=True)
    assert rows(table.read()) == [(9, "only")]


def test_small_upsert_rewrites_one_bucket_without_listing_old_versions(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    with session_settings(spark, {BUCKET_ROWS_SETTING: "100"}):
        table.write(frame(*((n, "old") for n in range(3000))), 0)
    files_before = set(table.read().inputFiles())
    changes_df = frame((7, "new"))
    with mock.patch.object(
        filesystem, "children", wraps=filesystem.children
    ) as listing_spy:
        table.write(changes_df, 1)
        assert len(table.read(matching=changes_df.select("id")).inputFiles()) == 1
    assert [call.args[1].rsplit("/")[-1] for call in listing_spy.call_args_list] == [
        "merged"
    ]

    (rewritten_file,) = set(table.read().inputFiles()) - files_before
    assert len(files_before) == 30 and spark.read.parquet(rewritten_file).count() < 150
    assert table.read().count() == 3000


def test_deduplicates_by_key_and_scans_only_the_matching_week_partition(
    spark, tmp_path
):
    schema = "id int, day date"
    old_row = (1, date(2020, 1, 1))
    recent_row = (2, date(2024, 1, 1))
    retried_row = (3, date(2024, 1, 2))
    table = DeduplicatedTable(spark, f"{tmp_path}/log", schema, ["id"], time="day")
    table.add(create_small_dataframe(spark, [old_row, old_row, (4, None)], schema), 1)
    with stop_at("log", 2):
        table.add(create_small_dataframe(spark, [retried_row], schema), 2)
    table.add(create_small_dataframe(spark, [recent_row], schema), 2)

    with opened_folders() as opened_paths:
        assert rows(
            table.add(
                create_small_dataframe(spark, [recent_row, retried_row], schema), 3
            )
        ) == [retried_row]
    (scanned_path,) = (path for path in opened_paths if "/v00000003" not in path)
    assert scanned_path.endswith("/part=2024-01-01")
    assert (
        rows(table.add(create_small_dataframe(spark, [old_row, (4, None)], schema), 4))
        == []
    )
    assert rows(table.read()) == [old_row, recent_row, retried_row, (4, None)]


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    with session_settings(spark, {BUCKET_ROWS_SETTING: "500"}):
        written_table = LookupTable.write(spark.range(10_000), str(tmp_path), "id")
    table = LookupTable.open(spark, written_table.record())
    with opened_folders() as opened_paths:
        assert rows(table.look_up([7, 7, None, -1])) == [(7,)]
    assert len(opened_paths) <= 2 and len(table.read().inputFiles()) == 20
    assert rows(table.look_up([])) == []
    keys_df = spark.range(-3000, 3000).selectExpr("int(id) AS id")
    assert rows(table.look_up(keys_df)) == [(n,) for n in range(3000)]


def test_intermediate_results_use_shared_dir_and_are_deleted_on_scope_exit(
    spark, frame
):
    def materialize_and_get_path():
        return pathlib.Path(urlparse(materialize(frame((1, "a"))).inputFiles()[0]).path)

    unscoped_path = materialize_and_get_path()
    with scratch_scope(spark):
        (scoped_path,) = run_in_parallel(spark, materialize_and_get_path)
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(get_shared_dir(spark)).path)


def test_settings_are_restored_after_overlapping_contexts(spark):
    first, second = (
        session_settings(spark, {"spark.earshot.test": value}) for value in "ab"
    )
    with ExitStack() as outer_stack:
        with first:
            outer_stack.enter_context(second)
        assert spark.conf.get("spark.earshot.test") == "b"
    assert spark.conf.get("spark.earshot.test", None) is None


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
