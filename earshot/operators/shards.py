"""A matrix sharded by user similarity, for algorithms that alternate between rows and columns.

Each user and track has a home shard, which stores its cells and computes its vector. A track is
assigned to the shard with most of its users. A vector is sent once to each shard that needs it. In
a full iteration (users to tracks to users), the vector of a track used only in its home shard is
neither shuffled nor stored. A *split* key has no home shard: each shard computes partial sums over
its own cells, and Spark merges them.

*Routed* vectors have the columns ``key``, ``features`` and ``to`` (the destination shards).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from earshot.functions.batches import (
    iter_row_slices,
    register_pickle_by_value,
    group_into_lists,
    to_matrix,
    to_vector_column,
)
from earshot.operators.matrix import AxisStats, SparseMatrix
from earshot.operators.tastes import partition_rows_by_similarity
from earshot.runtime import checkpoint, materialize

# Per-vector overhead in a broadcast hash table, excluding the vector's elements.
_VECTOR_OVERHEAD_BYTES = 64

# Each iteration would broadcast through the driver, so about this many broadcasts share one limit.
_BROADCASTS = 10

# A shard is held in memory with its vectors, so each cell counts as this many rows for task sizing.
_ROWS_PER_CELL = 4

_RESULT_COLUMNS = ["key", "is_split", "to", "features"]


class UpdateStep(Protocol):
    """Computes a key's vector of length ``rank`` from ``n_sums`` sums over its cells."""

    rank: int
    n_sums: int

    def sums(self, vectors: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return one row of sums per key, for a batch of keys with the same number of cells."""

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Return the vector for each row of sums."""


@contextmanager
def sharded(
    matrix: SparseMatrix, rank: int, short_sums: bool = False
) -> Iterator[ShardedMatrix | None]:
    """Yield the sharded matrix, cached within the context, or None if its vectors can be broadcast.

    Set ``short_sums`` if a row of sums is no longer than a vector. Any track is then split if that
    reduces the data shuffled.
    """
    n_vectors = _BROADCASTS * max(matrix.rows.size, matrix.columns.size)
    if matrix.sizing.can_broadcast(n_vectors, 8 * rank + _VECTOR_OVERHEAD_BYTES):
        yield None
        return
    shards = ShardedMatrix(matrix, short_sums)
    shards.lists.persist()
    try:
        # Later plans can only rely on the cache's partitioning once it is materialized.
        shards.lists.count()
        yield shards
    finally:
        shards.lists.unpersist()


class ShardedMatrix:
    """A sparse matrix stored as adjacency lists partitioned by shard.

    ``lists`` holds the opposite-axis keys (``others``) and ``values`` of the cells that each
    ``shard`` aggregates for a key.
    """

    def __init__(self, matrix: SparseMatrix, short_sums: bool):
        self.matrix, self._short_sums = matrix, short_sums
        self._count = matrix.sizing.tasks(_ROWS_PER_CELL * matrix.n_cells)
        row_key, column_key = matrix.rows.key, matrix.columns.key
        key_types = [matrix.cells.schema[key].dataType for key in (row_key, column_key)]
        self._type = (
            "bigint"
            if all(isinstance(t, IntegralType) for t in key_types)
            else "string"
        )
        self._schema = (
            f"key {self._type}, is_split boolean, to array<int>, features array<double>"
        )

        row_key, column_key = (f"{self._type}({key})" for key in (row_key, column_key))
        stack_expr = f"""stack(2,
            true, _row_at, {row_key}, _row_split, {column_key}, _column_at,
            false, _column_at, {column_key}, _column_split, {row_key}, _row_at
        ) AS (is_row, own_at, key, is_split, other, other_at)"""
        self.lists = (
            _assign_shards(matrix, self._count, short_sums)
            .withColumn(
                "shard", F.expr("explode(array_distinct(array(_row_at, _column_at)))")
            )
            .repartition(self._count, "shard")
            .selectExpr("shard", f"double({matrix.value}) AS value", stack_expr)
            .where("own_at = shard")
            .groupBy("shard", "is_row", "key", "is_split")
            .agg(
                F.expr("collect_set(other_at) AS to"),
                F.expr("collect_list((other, value)) own"),
            )
            .withColumns({"others": F.col("own.other"), "values": F.col("own.value")})
            .drop("own")
        )

    def addressed(self, axis: AxisStats, vectors: DataFrame) -> DataFrame:
        """Add destination shards to a DataFrame with one vector per key of the axis."""
        keyed = vectors.selectExpr(f"{self._type}({axis.key}) key", "features")
        return self._routes(axis).join(keyed, "key")

    def made(self, axis: AxisStats, features: Column) -> DataFrame:
        """Build routed vectors from an expression over the axis's key column, avoiding a join."""
        keyed = self._routes(axis).withColumn(axis.key, self._own_key(axis))
        return keyed.select("key", "to", features.alias("features"))

    def table(self, axis: AxisStats, routed_vectors: DataFrame) -> DataFrame:
        """Drop the routing and restore the original key column. The inverse of `addressed`."""
        return routed_vectors.select(self._own_key(axis).alias(axis.key), "features")

    @contextmanager
    def sent_once(self, routed_vectors: DataFrame) -> Iterator[None]:
        """Shuffle checkpointed vectors once and cache them for all steps within the context."""
        messages = self._send(routed_vectors).persist()
        try:
            messages.count()
            yield
        finally:
            messages.unpersist()

    def solve(
        self, axis: AxisStats, fixed_vectors: DataFrame, step: UpdateStep
    ) -> DataFrame:
        """Compute the vectors of one axis, holding those of the other axis fixed."""
        return self._solve(axis, self._lists_of(axis), self._send(fixed_vectors), step)

    def solve_and_store(
        self, axis: AxisStats, fixed_vectors: DataFrame, step: UpdateStep
    ) -> DataFrame:
        """Like `solve`, but checkpointed. Unsplit and split keys share one shuffle of vectors."""

        def solve_shard(adjacency: pa.Table, messages: pa.Table) -> pa.Table:
            return _compute_shard_vectors(adjacency, messages, step)

        shard_results = checkpoint(
            self._in_shards(
                self._lists_of(axis), self._send(fixed_vectors), solve_shard
            )
        )
        return self._completed(axis, shard_results, step)

    def round_trip(
        self, row_vectors: DataFrame, column_step: UpdateStep, row_step: UpdateStep
    ) -> tuple[DataFrame, DataFrame]:
        """Solve for the column vectors and then the row vectors, checkpointing only the latter.

        Also returns each shard's flattened partial Gram matrix of the columns, as ``features``.
        """
        columns = self.matrix.columns
        row_messages = self._send(row_vectors)
        remote_shards = F.expr("IF(is_split, to, array_remove(to, shard))")
        shared_columns = (
            self._lists_of(columns)
            .withColumn("to", remote_shards)
            .where("size(to) > 0")
        )
        # A split column has no home shard, so its first destination is treated as the owner.
        kind_expr = "IF(is_split AND copy = 0, 'own', 'foreign')"
        column_messages = self._send(
            self._solve(columns, shared_columns, row_messages, column_step), kind_expr
        )

        def iterate_shard(adjacency: pa.Table, messages: pa.Table) -> pa.Table:
            return _run_shard_iteration(adjacency, messages, column_step, row_step)

        shard_results = checkpoint(
            self._in_shards(
                self.lists, row_messages.union(column_messages), iterate_shard
            )
        )
        solved = self._completed(self.matrix.rows, shard_results, row_step)
        return solved, shard_results.where("key IS NULL").select("features")

    def _completed(
        self, axis: AxisStats, shard_results: DataFrame, step: UpdateStep
    ) -> DataFrame:
        """Union the vectors of unsplit keys with those solved from split keys' partial sums."""
        solved = shard_results.where("NOT is_split")
        if not self._has_split_keys(axis):
            return solved
        return solved.union(
            checkpoint(self._add_up(shard_results.where("is_split"), step))
        )

    def _routes(self, axis: AxisStats) -> DataFrame:
        destinations = self._lists_of(axis).select(
            "key", F.explode("to").alias("shard")
        )
        return destinations.groupBy("key").agg(F.collect_set("shard").alias("to"))

    def _own_key(self, axis: AxisStats) -> Column:
        return F.col("key").cast(self.matrix.cells.schema[axis.key].dataType)

    def _lists_of(self, axis: AxisStats) -> DataFrame:
        return self.lists.where(F.col("is_row") == (axis is self.matrix.rows))

    def _has_split_keys(self, axis: AxisStats) -> bool:
        return axis.hot.counts is not None or (
            self._short_sums and axis is self.matrix.columns
        )

    def _send(self, routed_vectors: DataFrame, kind_expr: str = "'fixed'") -> DataFrame:
        copies = routed_vectors.selectExpr("*", "posexplode(to) AS (copy, shard)")
        messages = copies.selectExpr(
            "shard", f"{kind_expr} AS kind", "key AS source", "features"
        )
        return messages.repartition(self._count, "shard")

    def _in_shards(
        self, adjacency: DataFrame, messages: DataFrame, func: Callable
    ) -> DataFrame:
        # Either input may appear several times in a plan, so re-alias the columns for each use.
        adjacency, messages = (
            df.toDF(*df.columns).groupBy("shard") for df in (adjacency, messages)
        )
        return adjacency.cogroup(messages).applyInArrow(func, self._schema)

    def _solve(
        self,
        axis: AxisStats,
        adjacency: DataFrame,
        messages: DataFrame,
        step: UpdateStep,
    ) -> DataFrame:
        def solve_shard(adjacency: pa.Table, messages: pa.Table) -> pa.Table:
            return _compute_shard_vectors(adjacency, messages, step)

        solved = self._in_shards(adjacency.where("NOT is_split"), messages, solve_shard)
        if not self._has_split_keys(axis):
            return solved
        partial_sums = self._in_shards(
            adjacency.where("is_split"), messages, solve_shard
        )
        return solved.union(self._add_up(partial_sums, step))

    def _add_up(self, partial_sums: DataFrame, step: UpdateStep) -> DataFrame:
        def merge_bucket(sums: pa.Table) -> pa.Table:
            return _merge_partial_sums(sums, step)

        bucketed = partial_sums.withColumn(
            "lot", F.pmod(F.xxhash64("key"), F.lit(self._count))
        )
        return bucketed.groupBy("lot").applyInArrow(merge_bucket, self._schema)


def _assign_shards(matrix: SparseMatrix, n_shards: int, short_sums: bool) -> DataFrame:
    """Assign each cell a row shard and a column shard, and flag whether either key is split."""
    row_key = matrix.rows.key
    column_key = matrix.columns.key
    cells = matrix.cells
    for axis, flag_col in (matrix.rows, "_row_split"), (
        matrix.columns,
        "_column_split",
    ):
        if axis.hot.counts is None:
            cells = cells.withColumn(flag_col, F.lit(False))
        else:
            cells = cells.join(
                axis.hot.split_keys(axis.key, flag_col), axis.key, "left"
            )
            cells = cells.withColumn(flag_col, F.isnotnull(flag_col))

    shard_ids = _collision_free_shard_ids(cells.sparkSession, n_shards)
    hot_rows = matrix.rows.hot
    row_partitions = hot_rows.replicate(
        partition_rows_by_similarity(matrix, len(shard_ids))
    )
    partition = F.coalesce(
        "_part", F.pmod(F.xxhash64(row_key, column_key), F.lit(len(shard_ids)))
    )
    cells = hot_rows.salt(cells, by=column_key).join(
        row_partitions, hot_rows.columns, "left"
    )
    cells = cells.withColumn("_row_at", F.get(F.lit(shard_ids), partition.cast("int")))

    column_window = Window.partitionBy(*matrix.columns.hot.columns)
    cells = matrix.columns.hot.salt(cells, by=row_key)
    # XOR the shard IDs with a per-column hash so that ties don't all resolve to the same shard.
    xor_mask = F.hash(column_key)
    masked_mode = F.mode(xor_mask.bitwiseXOR(F.col("_row_at")), True).over(
        column_window
    )
    cells = cells.withColumn("_home", xor_mask.bitwiseXOR(masked_mode))
    if short_sums:
        n_remote_cells = F.expr("count_if(_row_at != _home)").over(column_window)
        is_split_cheaper = (
            F.size(F.collect_set("_row_at").over(column_window)) < n_remote_cells
        )
        cells = cells.withColumn(
            "_column_split", F.col("_column_split") | is_split_cheaper
        )
    cells = cells.withColumn("_column_at", F.expr("IF(_column_split, _row_at, _home)"))
    assignment_cols = "_row_at", "_row_split", "_column_at", "_column_split"
    return materialize(
        cells.select(row_key, column_key, matrix.value, *assignment_cols)
    )


def _collision_free_shard_ids(spark: SparkSession, n_shards: int) -> list[int]:
    """Return shard IDs that hash to distinct partitions, so that no two shards share a task."""
    candidate_ids = spark.range(32 * n_shards).selectExpr("int(id) AS name")
    min_ids = candidate_ids.groupBy(F.pmod(F.hash("name"), F.lit(n_shards))).min("name")
    return sorted(shard_id for _, shard_id in min_ids.collect())


def _compute_shard_vectors(
    adjacency: pa.Table, fixed_vectors: pa.Table, step: UpdateStep
) -> pa.Table:
    """Compute the vector of each unsplit key and the partial sums of each split key."""
    vectors = to_matrix(fixed_vectors["features"], step.rank)
    results = []
    for is_split, finalize, width in (False, step.solve, step.rank), (
        True,
        np.asarray,
        step.n_sums,
    ):
        subset = adjacency.filter(pc.equal(adjacency["is_split"], is_split))
        vector_indices = pc.index_in(
            pc.list_flatten(subset["others"]), fixed_vectors["source"]
        ).to_numpy()
        values = pc.list_flatten(subset["values"]).to_numpy()
        lengths = pc.list_value_length(subset["values"]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        output = np.empty((len(subset), width))
        # Batch lists of equal length so that the multiplication is vectorized.
        for length in np.unique(lengths).tolist():
            key_indices = np.flatnonzero(lengths == length)
            for batch in iter_row_slices(
                len(key_indices), length * step.rank + step.n_sums
            ):
                cell_indices = offsets[key_indices[batch], None] + np.arange(length)
                output[key_indices[batch]] = finalize(
                    step.sums(
                        vectors[vector_indices[cell_indices]], values[cell_indices]
                    )
                )
        destinations = subset["to"].cast(pa.list_(pa.int32()))
        results.append(
            pa.table(
                [
                    subset["key"],
                    subset["is_split"],
                    destinations,
                    to_vector_column(output),
                ],
                _RESULT_COLUMNS,
            )
        )
    return pa.concat_tables(results)


def _run_shard_iteration(
    adjacency: pa.Table,
    messages: pa.Table,
    column_step: UpdateStep,
    row_step: UpdateStep,
) -> pa.Table:
    """Update one shard's columns and then its rows.

    Returns the `_compute_shard_vectors` output for the rows, followed by one record with a null key
    that holds the shard's partial Gram matrix.
    """
    received = messages.select(["source", "features"])
    kinds = messages["kind"]
    fixed, owned, remote = (
        received.filter(pc.equal(kinds, k)) for k in ("fixed", "own", "foreign")
    )
    local_columns = adjacency.filter(
        pc.invert(pc.or_(adjacency["is_row"], adjacency["is_split"]))
    )
    solved = _compute_shard_vectors(local_columns, fixed, column_step)
    owned = pa.concat_tables(
        [owned, pa.table([solved["key"], solved["features"]], schema=received.schema)]
    )
    row_results = _compute_shard_vectors(
        adjacency.filter(adjacency["is_row"]),
        pa.concat_tables([owned, remote]),
        row_step,
    )
    vectors = to_matrix(owned["features"], column_step.rank)
    partial_gram = pa.Table.from_pylist(
        [{"features": (vectors.T @ vectors).ravel()}], row_results.schema
    )
    return pa.concat_tables([row_results, partial_gram])


def _merge_partial_sums(partial_sums: pa.Table, step: UpdateStep) -> pa.Table:
    """Solve each split key from its partial sums, and route it to all of their destinations."""
    keys = pc.unique(partial_sums["key"])
    key_indices = pc.index_in(partial_sums["key"], keys).to_numpy()
    sums = np.zeros((len(keys), step.n_sums))
    np.add.at(sums, key_indices, to_matrix(partial_sums["features"], step.n_sums))
    source_indices = np.repeat(
        key_indices, pc.list_value_length(partial_sums["to"]).to_numpy()
    )
    routes = np.unique(
        [source_indices, pc.list_flatten(partial_sums["to"]).to_numpy()], axis=1
    )
    is_split = np.ones(len(keys), bool)
    destinations = group_into_lists(*routes, len(keys))
    return pa.table(
        [keys, is_split, destinations, to_vector_column(step.solve(sums))],
        _RESULT_COLUMNS,
    )


register_pickle_by_value(__name__)
