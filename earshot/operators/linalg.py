"""Products of a sparse matrix with tall-and-skinny matrices stored as tables of vectors.

Each table has a key column and ``features``, and always stays distributed. Only square matrices
of the vector dimension are collected to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Generator, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from earshot.functions.batches import (
    register_pickle_by_value,
    to_matrix,
    to_vector_column,
)
from earshot.functions.vectors import weighted_sum
from earshot.operators.matrix import SparseMatrix
from earshot.operators.shards import ShardedMatrix, sharded
from earshot.runtime import checkpoint

# Up to this many tasks report partial sums via an accumulator. Above it, executors aggregate them.
_MAX_ACCUMULATOR_TASKS = 256

_FEATURES_FIELD = StructField("features", ArrayType(DoubleType()))


def gram(
    vectors: DataFrame, length: int, column: Column | str = "features"
) -> np.ndarray:
    """Compute the Gram matrix ``V.T @ V`` of the row vectors. Only the total is collected."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            block = to_matrix(batch.column(0), length)
            total += block.T @ block
        yield pa.record_batch({"total": to_vector_column(total.reshape(1, -1))})

    return _add_up(
        vectors.select(column).mapInArrow(partial_sum, "total array<double>"), length
    )


def _add_up(partials: DataFrame, length: int) -> np.ndarray:
    """Sum a single column of flattened square matrices element-wise."""
    sums = partials.select(F.posexplode(*partials.columns)).groupBy("pos").sum("col")
    total = np.zeros((length, length))
    for index, value in sums.collect():
        total.flat[index] = value
    return total


def multiply_by_matrix(column: Column | str, right: np.ndarray) -> Column:
    """Right-multiply each non-null row vector by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vector_column(to_matrix(vectors, len(right)) @ right)

    return multiply(column)


class MatrixProduct(NamedTuple):
    """A materialized product ``P = S @ M``, its Gram matrix ``P.T @ P``, and ``trace(S.T @ P)``."""

    table: DataFrame
    gram: np.ndarray
    agreement: float


class _PerPartitionAccumulator(AccumulatorParam):
    """Stores one value per partition so that task retries are not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, other: dict) -> dict:
        acc.update(other)
        return acc


class BroadcastMultiplier:
    """Computes ``R @ V @ M`` repeatedly for a fixed sparse matrix ``R`` and varying ``V``, ``M``.

    ``V`` must be small. It is broadcast to cells that are partitioned by row, so the aggregation
    needs no shuffle. The partitioned cells stay cached until the ``with`` block exits, and hot
    keys are salted.
    """

    def __init__(self, matrix: SparseMatrix, length: int):
        self._matrix = matrix
        salted = matrix.rows.hot.salt(matrix.cells, by=matrix.columns.key)
        n_partitions = matrix.sizing.tasks(matrix.n_cells)
        self._cells = salted.repartition(n_partitions, *matrix.rows.hot.columns)
        shuffle_partitions = int(
            matrix.cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._n_tasks = max(n_partitions, shuffle_partitions)
        self._sum = weighted_sum(matrix.value, "features", length).alias("features")

    def __enter__(self) -> BroadcastMultiplier:
        self._cells.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cells.unpersist()

    def __call__(
        self,
        vectors: DataFrame,
        right: np.ndarray,
        store: Callable[[DataFrame], DataFrame] = checkpoint,
    ) -> MatrixProduct:
        """Materialize ``R @ V @ M`` for a square ``M``. ``vectors`` needs one vector per column.

        With few tasks, the statistics are accumulated while writing, which saves an extra pass.
        """
        sums = self._sums(vectors)
        if self._n_tasks > _MAX_ACCUMULATOR_TASKS:
            sums, length = checkpoint(sums), len(right)
            table = store(
                sums.withColumn("features", multiply_by_matrix("features", right))
            )
            return MatrixProduct(
                table, gram(table, length), np.trace(gram(sums, length) @ right)
            )

        partials = vectors.sparkSession.sparkContext.accumulator(
            {}, _PerPartitionAccumulator()
        )
        zero = np.zeros((2, *right.shape))

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = zero
            for batch in batches:
                block = to_matrix(batch["features"], len(right))
                product = block @ right
                total = total + [product.T @ product, block.T @ product]
                yield batch.set_column(1, "features", to_vector_column(product))
            partials.add({TaskContext.get().partitionId(): total})

        table = store(
            sums.mapInArrow(
                multiply_partition, StructType([sums.schema[0], _FEATURES_FIELD])
            )
        )
        gram_matrix, cross_gram = sum(
            (partials.value.pop(i) for i in sorted(partials.value)), zero
        )
        return MatrixProduct(table, gram_matrix, np.trace(cross_gram))

    def _sums(self, vectors: DataFrame) -> DataFrame:
        joined = self._cells.join(F.broadcast(vectors), self._matrix.columns.key)
        return joined.groupBy(self._matrix.rows.key).agg(self._sum)


class IterationResult(NamedTuple):
    """``X.T @ X``, ``Y.T @ Y``, ``trace(X.T @ R @ Y)`` and a callable to materialize ``X, Y``."""

    xx: np.ndarray
    yy: np.ndarray
    agreement: float
    tables: Callable[[], tuple[DataFrame, DataFrame]]


class AlternatingIterator(NamedTuple):
    """Alternates ``X = R @ Y @ M`` and ``Y = R.T @ X @ N`` indefinitely, from ``Y = start``.

    ``M`` is initially ``first`` and then ``to_rows(Y.T @ Y)``; ``N`` is ``to_columns(X.T @ X)``.
    If given, ``store`` is called on every ``Y``.
    """

    start: DataFrame
    first: np.ndarray
    to_rows: Callable[[np.ndarray], np.ndarray]
    to_columns: Callable[[np.ndarray], np.ndarray]
    store: Callable[[DataFrame], DataFrame] | None = None

    @contextmanager
    def over(self, matrix: SparseMatrix) -> Iterator[Iterator[IterationResult]]:
        """Yield the iterations over ``R``. Consume them and call ``tables`` inside the context."""
        with sharded(matrix, len(self.first), short_sums=True) as shards:
            iterations = (
                self._in_shards(shards) if shards else self._by_broadcast(matrix)
            )
            with closing(iterations):
                yield iterations

    def _by_broadcast(self, matrix: SparseMatrix) -> Generator[IterationResult]:
        y = self.start
        m = self.first
        length = len(self.first)
        with BroadcastMultiplier(matrix, length) as forward, BroadcastMultiplier(
            matrix.transposed(), length
        ) as backward:
            while True:
                x, xx, _ = forward(y, m)
                y, yy, cross_trace = backward(
                    x, self.to_columns(xx), self.store or checkpoint
                )
                yield IterationResult(
                    xx, yy, cross_trace, functools.partial(tuple, [x, y])
                )
                m = self.to_rows(yy)

    def _in_shards(self, shards: ShardedMatrix) -> Generator[IterationResult]:
        """Iterate storing only ``R @ Y``. ``M`` depends on all of ``Y``, so it is applied later."""
        rows = shards.matrix.rows
        columns = shards.matrix.columns
        length = len(self.first)

        def compute_y(sums: DataFrame, backward_step: _LinearUpdateStep) -> DataFrame:
            return shards.table(columns, shards.solve(columns, sums, backward_step))

        def materialize_tables(
            x: DataFrame, y: DataFrame | None, *y_args: object
        ) -> tuple:
            return checkpoint(x), checkpoint(compute_y(*y_args)) if y is None else y

        forward_step = _LinearUpdateStep(length)
        m = self.first
        sums = shards.solve_and_store(
            rows, shards.addressed(columns, self.start), forward_step
        )
        while True:
            x = shards.table(rows, sums).withColumn(
                "features", multiply_by_matrix("features", m)
            )
            xx = gram(x, length)
            n = self.to_columns(xx)
            backward_step = _LinearUpdateStep(length, m, n)
            y = self.store(compute_y(sums, backward_step)) if self.store else None
            next_sums, partial_grams = shards.round_trip(
                sums, backward_step, forward_step
            )
            yy = _add_up(partial_grams, length)
            cross_trace = np.trace(yy @ np.linalg.pinv(n))
            yield IterationResult(
                xx,
                yy,
                cross_trace,
                functools.partial(materialize_tables, x, y, sums, backward_step),
            )
            sums, m = next_sums, self.to_rows(yy)


class _LinearUpdateStep:
    """Sums a key's vectors weighted by cell value, then multiplies by the square ``factors``."""

    def __init__(self, length: int, *factors: np.ndarray):
        self.rank = self.n_sums = length
        self._factors = factors

    def sums(self, vectors: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values[:, None, :] @ vectors)[:, 0]

    def solve(self, sums: np.ndarray) -> np.ndarray:
        return functools.reduce(np.matmul, self._factors, sums)


register_pickle_by_value(__name__)
