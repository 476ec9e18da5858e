"""Look up a user's requested tracks in the rating histories of their neighbors.

One row per user, neighbor and track would mean hundreds of rows per rating, most with no match.
Instead, tracks, neighbors and histories are shuffled as arrays and intersected within each task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.blocks import join_in_blocks
from earshot.operators.matrix import SparseMatrix
from earshot.operators.skew import HotKeys, attach
from earshot.runtime import materialize


def lookup_cells(
    matrix: SparseMatrix,
    pairs: DataFrame,
    requests: DataFrame,
    join_key: str,
    centred: bool = False,
) -> DataFrame:
    """Return the cells of each pair's matrix row in the columns requested for its ``join_key``.

    Equivalent to ``pairs.join(requests, join_key).join(matrix.cells, [row key, column key])``. If
    ``centred``, the mean of the full matrix row is subtracted from each value.
    """
    row_key = matrix.rows.key
    column_key = matrix.columns.key
    hot_keys = replace(matrix.rows.hot, key=join_key)
    output_cols = dict.fromkeys([*pairs.columns, *requests.columns, matrix.value])
    cells = matrix.cells.select(row_key, column_key, matrix.value)
    if matrix.is_small():
        cells = _mean_center(matrix, cells) if centred else cells
        num_tasks = matrix.sizing.tasks(matrix.columns.overlap)
        replicated = hot_keys.replicate(pairs).repartition(num_tasks, *hot_keys.columns)
        probes = replicated.join(
            hot_keys.salt(requests, by=column_key), hot_keys.columns
        )
        return probes.join(F.broadcast(cells), [row_key, column_key]).select(
            *output_cols
        )

    neighbors = _collect_salted_lists(pairs, hot_keys, row_key)
    tracks = _collect_salted_lists(requests, hot_keys, column_key)
    request_cols = [name for name in requests.columns if name != join_key]
    tracks = tracks.selectExpr(
        join_key, *(f"_list.{name} AS _all_{name}" for name in request_cols)
    )
    probe_lists = materialize(neighbors.join(tracks, join_key))
    if hot_keys.counts is None:
        return _lookup_in_blocks(matrix, probe_lists, cells, centred).select(
            *output_cols
        )
    regular_cells, hot_cells = hot_keys.apart(cells, row_key)
    matches = _lookup_in_blocks(matrix, probe_lists, regular_cells, centred).select(
        *output_cols
    )
    hot_cells = _mean_center(matrix, hot_cells) if centred else hot_cells
    return matches.union(
        _lookup_in_hot_rows(matrix, probe_lists, hot_cells).select(*output_cols)
    )


def _mean_center(matrix: SparseMatrix, cells: DataFrame) -> DataFrame:
    """Subtract each matrix row's mean from its values. ``cells`` must contain complete rows."""
    row_key, value_col = matrix.rows.key, matrix.value
    means = matrix.broadcast_if_small(
        cells.groupBy(row_key).agg(F.avg(value_col).alias("_mean"))
    )
    return (
        attach(cells, means, row_key)
        .withColumn(value_col, F.col(value_col) - F.col("_mean"))
        .drop("_mean")
    )


def _collect_salted_lists(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    """Collect each key's rows into ``_list`` arrays of at most ``lane_rows`` structs each."""
    row_number = F.row_number().over(
        Window.partitionBy(*hot_keys.columns).orderBy(salt_col)
    )
    entry = F.struct(*(name for name in df.columns if name != hot_keys.key))
    paged = hot_keys.salt(df, salt_col).withColumn(
        "_page", F.ceil(row_number / hot_keys.lane_rows)
    )
    lists = paged.groupBy(*hot_keys.columns, "_page").agg(
        F.collect_list(entry).alias("_list")
    )
    return lists.select(hot_keys.key, "_list")


def _request_columns_at(probe_lists: DataFrame, index_expr: str) -> dict:
    """Return the column expressions for the request at a zero-based index in the arrays."""
    array_cols = (name for name in probe_lists.columns if name.startswith("_all_"))
    return {
        name.removeprefix("_all_"): F.expr(f"{name}[{index_expr}]")
        for name in array_cols
    }


def _lookup_in_blocks(
    matrix: SparseMatrix, probe_lists: DataFrame, cells: DataFrame, centred: bool
) -> DataFrame:
    """Intersect the requested tracks with full histories, mean-centering only after the join."""
    row_key = matrix.rows.key
    column_key = matrix.columns.key
    value_col = matrix.value
    cost_expr = (
        f"{matrix.n_cells // max(1, matrix.rows.size)}L + size(_all_{column_key})"
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct(column_key, value_col))).alias(
        "_cells"
    )
    histories = cells.groupBy(row_key).agg(
        sorted_cells, F.avg(value_col).alias("_mean")
    )
    histories = histories.selectExpr(
        row_key, "_mean", f"_cells.{column_key} _keys", f"_cells.{value_col} _values"
    )
    matched_value = F.expr("_values[int(array_position(_keys, _key)) - 1]")
    return (
        join_in_blocks(probe_lists, histories, [row_key], matrix.sizing, cost_expr)
        .withColumn("_key", F.explode(F.array_intersect("_keys", f"_all_{column_key}")))
        .withColumn(
            value_col, matched_value - F.col("_mean") if centred else matched_value
        )
        .withColumns(
            _request_columns_at(
                probe_lists, f"int(array_position(_all_{column_key}, _key)) - 1"
            )
        )
        .withColumn(column_key, F.col("_key"))
    )


def _lookup_in_hot_rows(
    matrix: SparseMatrix, probe_lists: DataFrame, cells: DataFrame
) -> DataFrame:
    """Probe hot users' histories one track at a time, as they are too large to shuffle as arrays."""
    row_key = matrix.rows.key
    column_key = matrix.columns.key
    _, hot_pairs = matrix.rows.hot.apart(
        probe_lists.selectExpr("*", "inline(_list)"), row_key
    )
    (n_probes,) = hot_pairs.selectExpr(
        f"coalesce(sum(size(_all_{column_key})), 0)"
    ).first()
    probes = hot_pairs.selectExpr(
        "*", f"explode(sequence(0, size(_all_{column_key}) - 1)) AS _place"
    )
    probes = probes.withColumns(_request_columns_at(probe_lists, "_place"))
    return matrix.look_up(probes, cells, [row_key, column_key], n_probes)
