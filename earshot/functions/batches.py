"""NumPy helpers for processing Arrow batches of vectors in Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Approximate size limit for intermediate matrices, so that they fit in the CPU cache.
_MAX_BLOCK_ELEMENTS = 1 << 18


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack a column of non-null vectors as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dim)


def to_vector_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_arrays(table: pa.Table, dim: int) -> list[np.ndarray]:
    """Convert each column to a NumPy array. Vector columns become matrices."""
    return [
        to_matrix(column, dim) if pa.types.is_list(column.type) else column.to_numpy()
        for column in table.columns
    ]


def to_table(arrays: Mapping[str, np.ndarray]) -> pa.Table:
    """Build an Arrow table from named NumPy arrays; the inverse of `to_arrays`."""
    return pa.table(
        {name: to_vector_column(a) if a.ndim > 1 else a for name, a in arrays.items()}
    )


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms. A zero row maps to the first basis vector."""
    # Divide by the largest absolute value first to avoid overflow and underflow when squaring.
    scale = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = np.where(
        scale > 0, matrix / np.where(scale > 0, scale, 1), np.eye(1, matrix.shape[1])
    )
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (scale * norms).ravel()


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that a block with ``n_columns`` columns fits in the CPU cache."""
    step = max(1, _MAX_BLOCK_ELEMENTS // max(1, n_columns))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def top_k_per_row(
    scores: np.ndarray, k: np.ndarray | int, min_score: np.ndarray | float
) -> np.ndarray:
    """Return the row and column indices of each row's top ``k`` scores of at least ``min_score``.

    Pairs are ordered by rank, with ties broken by the lower column index. A score of ``-inf`` is
    never selected. ``scores`` is modified in place.
    """
    k = np.broadcast_to(k, len(scores))
    min_score = np.broadcast_to(min_score, len(scores))
    active_rows = np.arange(len(scores) if scores.size else 0)
    selected = [np.empty((2, 0), dtype=np.int64)]
    while len(active_rows):
        max_idx = np.arange(len(active_rows)), scores.argmax(axis=1)
        is_eligible = (scores[max_idx] >= min_score[active_rows]) & (
            scores[max_idx] > -np.inf
        )
        scores[max_idx] = -np.inf
        needs_more = is_eligible & (k[active_rows] > len(selected))
        selected.append(np.stack([active_rows[is_eligible], max_idx[1][is_eligible]]))
        if not needs_more.all():
            active_rows = active_rows[needs_more]
            scores = scores[needs_more]
    return np.concatenate(selected, axis=1)


def to_mask(indices: pa.ListArray, n_columns: int) -> np.ndarray:
    """Convert lists of column indices to a boolean matrix. A null list gives an all-false row."""
    lengths = indices.value_lengths().fill_null(0).to_numpy()
    mask = np.zeros((len(indices), n_columns), dtype=bool)
    mask[np.repeat(np.arange(len(indices)), lengths), indices.flatten().to_numpy()] = (
        True
    )
    return mask


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect the values into one list per group id, from 0 to ``n_groups - 1``."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(n_groups + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values.take(order))


register_pickle_by_value(__name__)
