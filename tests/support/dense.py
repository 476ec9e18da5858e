"""Dense-matrix reference implementations used to verify the distributed factor models."""

import hashlib
from typing import NamedTuple

import numpy as np

from earshot.queries import inputs_sql
from tests.support.frames import run_duckdb_query


class DenseRatings(NamedTuple):
    """A zero-filled rating matrix with its sorted ids and a mask of the rated cells."""

    users: np.ndarray
    tracks: np.ndarray
    ratings: np.ndarray
    rated: np.ndarray


def view(data_dir, name, *ctes):
    """Evaluate the named CTE in DuckDB and return it as a pandas DataFrame."""
    default_ctes = (
        inputs_sql.CURRENT_RATINGS_CTE,
        inputs_sql.TRAIN_TEST_SPLIT_CTE,
        inputs_sql.UPDATED_RATINGS_CTE,
        inputs_sql.FACTOR_VECTORS_CTE,
    )
    sql = inputs_sql.query(*(ctes or default_ctes), f"SELECT * FROM {name}")
    return run_duckdb_query(sql, data_dir).to_pandas()


def matrix(cells, users=None, tracks=None):
    users = np.unique(cells.user_id) if users is None else users
    tracks = np.unique(cells.track_id) if tracks is None else tracks
    cells = cells[cells.user_id.isin(users) & cells.track_id.isin(tracks)]
    indices = np.searchsorted(users, cells.user_id), np.searchsorted(
        tracks, cells.track_id
    )
    ratings = np.zeros((len(users), len(tracks)))
    rated = np.zeros(ratings.shape, dtype=bool)
    ratings[indices], rated[indices] = cells.rating, True
    return DenseRatings(users, tracks, ratings, rated)


def load_saved_vectors(data_dir, side):
    """Return the sorted ids and factor matrix of the valid saved user or track vectors."""
    table = view(data_dir, f"{side}_vectors").sort_values(f"{side}_id")
    return table.iloc[:, 0].to_numpy(), np.stack(table.iloc[:, 1])


def align_vectors(ids, vectors, target_ids):
    """Return the vectors in ``target_ids`` order, with zeros for unknown ids."""
    vectors_by_id = dict(zip(ids, vectors))
    return np.array(
        [vectors_by_id.get(i, np.zeros(vectors.shape[1])) for i in target_ids]
    )


def entries_to_matrix(entries, key):
    """Pivot rows of ``key``, ``factor`` and ``value`` into sorted ids and a factor matrix."""
    table = (
        entries.toArrow().to_pandas().pivot(index=key, columns="factor", values="value")
    )
    return table.index.to_numpy(), table.to_numpy()


def start(tracks, rank=15):
    def hash_to_uniform(text):
        return (int(hashlib.md5(text.encode()).hexdigest()[:8], 16) + 0.5) / 2**32

    return np.array(
        [[hash_to_uniform(f"als:42:{t}:{f}") for f in range(rank)] for t in tracks]
    )


def solve_ridge(ratings, fixed_factors, penalty):
    normal_matrix = fixed_factors.T @ fixed_factors + penalty * np.eye(
        fixed_factors.shape[1]
    )
    return np.linalg.solve(normal_matrix, (ratings @ fixed_factors).T).T


def fit_als(ratings, track_factors, iterations=10, reg=0.001):
    errors = []
    for _ in range(iterations):
        user_factors = solve_ridge(ratings, track_factors, reg * ratings.shape[0])
        track_factors = solve_ridge(ratings.T, user_factors, reg * ratings.shape[1])
        errors.append(np.sqrt(np.mean((ratings - user_factors @ track_factors.T) ** 2)))
    return user_factors, track_factors, errors


def top_n_columns(scores, n):
    """Return each row's top ``n`` column indices, rounding to nine decimals; lower indices win ties."""
    return np.argsort(-np.rint(scores * 1e9), axis=1, kind="stable")[:, :n]


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))
