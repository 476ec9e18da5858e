"""Test batch job outputs, recovery after interruption and idempotent reruns."""

import pytest
from numpy.testing import assert_allclose

from earshot import cli
from earshot.operators.knn import knn_recommend, top_neighbors
from earshot.operators.matrix import SparseMatrix
from earshot.operators.similarity import similar_pairs
from earshot.plans import ingest, recommend
from earshot.plans.stores import IdDictionaries
from earshot.queries import (
    evaluation_sql,
    inputs,
    inputs_sql,
    neighbors_sql,
    ratings_sql,
)
from earshot.runtime import create_small_dataframe
from earshot.sources.datasets import read_table
from earshot.sources.ratings_file import HEADER, read_ratings
from earshot.sources.versions import read_published, read_record
from tests.support import dense
from tests.support.failures import list_completed_writes, stop_at
from tests.support.frames import CELLS_SCHEMA, assert_same_rows, rows, run_duckdb_query


def test_every_log_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    lines = [
        line for line, in rows(read_table(spark, odd_dir, "play_log_lines"), "line")
    ]
    loaded_df = ingest.load_play_log(
        spark, inputs.restore_log_files(spark, odd_dir), str(tmp_path)
    )
    rejected_rows = rows(read_published(spark, f"{tmp_path}/quarantine"))
    assert rejected_rows == [(line,) for line in lines if line.count("\t") != 5]
    assert loaded_df.count() + len(rejected_rows) == len(lines)


def test_headers_are_dropped_and_malformed_rating_lines_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [HEADER, '0,"cut', "1,a,1,2,3,4", "", HEADER, "2,b,1,2,3,x "]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    loaded_df = ingest.load_ratings_file(
        spark, f"{tmp_path}/ratings.csv", str(tmp_path)
    )
    assert rows(loaded_df) == [(1, "a", 1, 2, 3, 4)]
    rejected_df = read_published(spark, f"{tmp_path}/quarantine")
    assert rows(rejected_df) == [("",), ('0,"cut',), ("2,b,1,2,3,x ",)]


def test_prepare_reruns_after_interruption_or_log_change(spark, tmp_path, capsys):
    log_path = tmp_path / "all plays.tsv"
    output_dir = f"{tmp_path}/out"
    log_path.write_text("u\t\t\tAnn\tt1\tRun\n")
    with stop_at("ratings", 0):
        ingest.prepare_if_stale(spark, str(log_path), output_dir)
    first_result = ingest.prepare_if_stale(spark, str(log_path), output_dir)
    assert (
        first_result.n_rows == 1
        and ingest.prepare_if_stale(spark, str(log_path), output_dir) == first_result
    )

    log_path.write_text("u\t\t\tAnn\tt1\tRun\nu\t\t\tAnn\tt2\tWalk\n")
    assert ingest.prepare_if_stale(spark, str(log_path), output_dir).n_rows == 2
    cli.main(["prepare", str(log_path), output_dir])
    assert "Wrote 2 ratings" in capsys.readouterr().out
    assert rows(read_ratings(spark, f"{output_dir}/ratings"), "row_id") == [(0,), (1,)]


def test_pipeline_skips_completed_stages(spark, odd_dir, tmp_path):
    logs_path = inputs.restore_log_files(spark, odd_dir)

    def run_pipeline():
        return recommend.recommend_from_play_log(spark, logs_path, str(tmp_path), "knn")

    with stop_at("recommendations", 0):
        run_pipeline()
    prepared_writes = list_completed_writes(tmp_path / "prepared")
    run_pipeline()
    assert list_completed_writes(tmp_path / "prepared") == prepared_writes

    all_writes = list_completed_writes(tmp_path)
    assert_same_rows(
        run_pipeline(),
        run_duckdb_query(neighbors_sql.NAMED_RECOMMENDATIONS_FROM_LOG, odd_dir),
    )
    assert list_completed_writes(tmp_path) == all_writes


@pytest.mark.parametrize("user", [0, 12345])
def test_cli_recommends_for_single_user(spark, odd_dir, tmp_path, capsys, user):
    ratings_path = inputs.restore_ratings_files(spark, odd_dir)
    cli.main(["knn", ratings_path, f"{tmp_path}/knn", "--user", str(user)])
    expected = run_duckdb_query(
        f"{neighbors_sql.NAMED_RECOMMENDATIONS_FROM_FILE} WHERE user_id = {user}",
        odd_dir,
    )
    assert_same_rows(read_published(spark, f"{tmp_path}/knn/recommendations"), expected)
    holdout_error_sql = evaluation_sql.ERROR_BY_NEIGHBORS.replace(
        inputs_sql.VALID_RATINGS_CTE, ratings_sql.PARSED_RATINGS_CTE
    )
    published_errors = read_published(spark, f"{tmp_path}/knn/holdout_error")
    assert_same_rows(published_errors, run_duckdb_query(holdout_error_sql, odd_dir))
    assert "rmse" in capsys.readouterr().out

    cli.main(
        [
            "als",
            ratings_path,
            f"{tmp_path}/als",
            "--user",
            str(user),
            "--iterations",
            "2",
        ]
    )
    actual_users = rows(
        read_published(spark, f"{tmp_path}/als/recommendations"), "user_id"
    )
    assert actual_users == ([(0,)] if user == 0 else [])
    matrix = dense.matrix(
        dense.view(
            odd_dir,
            "cells",
            ratings_sql.PARSED_RATINGS_CTE,
            inputs_sql.LATEST_RATINGS_CTE,
        )
    )
    errors = dense.fit_als(matrix.ratings, dense.start(matrix.tracks), iterations=2)[-1]
    published_errors = rows(read_published(spark, f"{tmp_path}/als/training_error"))
    assert_allclose(
        published_errors,
        [(n, error, sum(errors) / 2) for n, error in enumerate(errors, 1)],
    )
    assert "mean_rmse" in capsys.readouterr().out
    valid_ratings = run_duckdb_query(ratings_sql.LOADED_RATINGS, odd_dir).to_pandas()
    assert read_record(spark, f"{tmp_path}/als/report") == {
        "n_rows": len(valid_ratings),
        "n_users": valid_ratings.user_id.nunique(),
        "n_tracks": valid_ratings.track_id.nunique(),
    }


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "dataset_stats" in capsys.readouterr().out
    cli.main(["query", "dataset_stats", odd_dir, "--output", str(tmp_path)])
    expected = run_duckdb_query(ratings_sql.DATASET_STATS, odd_dir)
    assert_same_rows(read_published(spark, str(tmp_path)), expected)


def test_reloading_existing_keys_adds_no_ids(spark, tmp_path):
    dictionaries = IdDictionaries(spark, str(tmp_path))
    for batch in ([("m", "m")], [("a", None), ("m", "z")], [("a", "z")]):
        dictionaries.extend(
            create_small_dataframe(spark, batch, "user_key string, track_key string")
        )
    assert rows(dictionaries.table.read().drop("load_no")) == [
        ("track", "m", 0),
        ("track", "z", 1),
        ("user", "a", 1),
        ("user", "m", 0),
    ]
