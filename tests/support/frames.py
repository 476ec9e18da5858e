"""Helpers for building, inspecting and comparing small DataFrames."""

from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameReader

from earshot.operators.factors import FactorModel
from earshot.runtime import create_small_dataframe
from earshot.sources.schemas import TABLE_SCHEMAS

CELLS_SCHEMA = "user_id bigint, track_id bigint, rating int"

# Disable broadcasts and lower the skew threshold so that ordinary keys count as hot keys.
CLUSTER_SETTINGS = {
    "spark.earshot.laneRows": "24",
    "spark.earshot.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    records = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def vectors(spark, key, ids, matrix):
    records = [(int(i), list(map(float, vector))) for i, vector in zip(ids, matrix)]
    return create_small_dataframe(
        spark, records, f"{key} bigint, features array<double>"
    )


def build_rank_one_model(spark, users, tracks):
    """Build a rank-one model from user and track mappings of id to factor value."""
    factor_dfs = [
        vectors(spark, key, factors, [[value] for value in factors.values()])
        for key, factors in (("user_id", users), ("track_id", tracks))
    ]
    return FactorModel(*factor_dfs, rank=1)


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def opened_folders():
    """Record every path that is read as Parquet within the block."""
    opened_paths = set()
    read_parquet = DataFrameReader.parquet

    def record_and_read(reader, *paths):
        opened_paths.update(paths)
        return read_parquet(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", record_and_read):
        yield opened_paths


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(df, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_keys = [(f.name, "ascending") for f in actual.schema if _is_sortable(f.type)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def _is_sortable(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))
