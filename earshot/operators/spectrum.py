"""Leading singular values of a sparse matrix, computed by randomized subspace iteration.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.linalg import AlternatingIterator
from earshot.operators.matrix import SparseMatrix
from earshot.runtime import checkpoint, create_small_dataframe

# Eigenvalues below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-13


def singular_values(
    matrix: SparseMatrix,
    n: int = 15,
    tolerance: float = 0.025,
    max_iterations: int = 1000,
) -> DataFrame:
    """Estimate the ``n`` largest singular values, indexed by ``component`` starting at 1.

    The subspace is oversampled to ``2 * n`` dimensions. Estimates converge from below, at worst
    like ``1/iteration``, so the last change times the iteration count approximates the remaining
    error. Iteration stops when that is within the relative ``tolerance``. Raises ``RuntimeError``
    if it does not converge within ``max_iterations``.
    """
    spark = matrix.cells.sparkSession
    key = matrix.columns.key
    schema = "component int, singular_value double"
    n = min(n, matrix.rows.size, matrix.columns.size)
    if n == 0:
        return create_small_dataframe(spark, [], schema)

    random_features = F.expr(
        f"transform(sequence(1, {2 * n}), i -> xxhash64({key}, i) / pow(2, 63))"
    )
    basis = checkpoint(
        matrix.cells.select(key).distinct().withColumn("features", random_features)
    )
    estimates = np.zeros(n)
    with AlternatingIterator(
        basis, np.eye(2 * n), _orthonormalizing_matrix, _orthonormalizing_matrix
    ).over(matrix) as steps:
        for iteration, step in zip(range(1, max_iterations + 1), steps):
            values, _ = _decompose_gram(step.yy)
            delta, estimates = np.abs(values[:n] - estimates), values[:n]
            if np.all(iteration * delta <= tolerance * estimates):
                return create_small_dataframe(
                    spark, list(enumerate(estimates.tolist(), start=1)), schema
                )
    raise RuntimeError(
        f"The singular values did not settle in {max_iterations} iterations."
    )


def _orthonormalizing_matrix(gram: np.ndarray) -> np.ndarray:
    return _decompose_gram(gram)[1]


def _decompose_gram(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``V.T @ V``, return the singular values of ``V`` and a matrix that orthonormalizes it."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    values = np.sqrt(
        np.where(eigenvalues > _EPSILON * abs(eigenvalues[0]), eigenvalues, 0.0)
    )
    return values, eigenvectors / np.where(values > 0, values, np.inf)
