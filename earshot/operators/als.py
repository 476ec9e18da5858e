"""Alternating least squares on the zero-filled rating matrix.

Unlike MLlib's ALS, unrated cells are fitted as observed zeros. With ``U`` users
and ``I`` tracks, each iteration computes

    X = R·Y·(YᵀY + reg·U·Id)⁻¹        and then        Y = Rᵀ·X·(XᵀX + reg·I·Id)⁻¹.

Zeros add nothing to ``R·Y``, and all rows share one small inverse, so each half-step is one sum
over the rated cells. The dense matrix is never materialized, even to compute the error.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.hashing import DEFAULT_SEED, seeded_uniform
from earshot.functions.vectors import zero_vector
from earshot.operators.factors import RANK, FactorModel, RidgeSolver, ridge_inverse
from earshot.operators.linalg import AlternatingIterator, gram
from earshot.operators.matrix import SparseMatrix
from earshot.runtime import checkpoint, run_in_parallel, create_small_dataframe
from earshot.sources.versions import (
    get_latest_version_dir,
    publish,
    publish_record,
    read_record,
)

REG_PARAM = 0.001


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters.

    If ``tolerance`` is set, training stops early once the relative change in RMSE is within it.
    """

    rank: int = RANK
    iterations: int = 10
    reg: float = REG_PARAM
    seed: int = DEFAULT_SEED
    tolerance: float | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg < 0:
            raise ValueError(
                "rank and iterations must be positive, and reg must not be negative"
            )


class AlsFit(NamedTuple):
    """A trained model, its RMSE over all cells after each iteration, and whether it converged."""

    model: FactorModel
    errors: Sequence[float]
    converged: bool
    n_users: int
    n_tracks: int


def init_factors(
    tracks: DataFrame, rank: int = RANK, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic initial vector, uniform in (0, 1), for each distinct ``track_id``."""
    return (
        tracks.select("track_id")
        .distinct()
        .withColumn("features", _random_vector(rank, seed))
    )


def als_fit(
    matrix: SparseMatrix,
    settings: AlsSettings = AlsSettings(),
    warm_start: DataFrame | None = None,
    progress_path: str | None = None,
) -> AlsFit:
    """Factorize a user-by-track matrix.

    ``warm_start`` holds initial track factors; tracks missing from it start at zero. If
    ``progress_path`` is set, each iteration is checkpointed there, and a later call with the same
    ratings, initial factors and settings resumes after the last completed iteration.
    """
    initial_factors = checkpoint(_initial_vectors(matrix, settings, warm_start))
    n_users = matrix.rows.size
    n_tracks = matrix.columns.size
    if matrix.n_cells == 0:
        empty_users = initial_factors.withColumnRenamed("track_id", "user_id")
        return AlsFit(
            FactorModel(empty_users, initial_factors, settings.rank), [], False, 0, 0
        )

    progress = (
        _TrainingCheckpoint(progress_path, matrix, initial_factors, settings)
        if progress_path
        else None
    )
    track_factors, errors = progress.resume() if progress else (initial_factors, [])
    store = progress.store if progress else None
    track_gram, sum_squared_ratings = run_in_parallel(
        initial_factors.sparkSession,
        lambda: gram(track_factors, settings.rank),
        lambda: matrix.cells.selectExpr("sum(double(rating) * rating)").collect()[0][0],
    )
    user_inverse_fn = functools.partial(ridge_inverse, penalty=settings.reg * n_users)
    track_inverse_fn = functools.partial(ridge_inverse, penalty=settings.reg * n_tracks)

    with AlternatingIterator(
        track_factors,
        user_inverse_fn(track_gram),
        user_inverse_fn,
        track_inverse_fn,
        store,
    ).over(matrix) as iterations:
        while True:
            user_gram, track_gram, cross_term, get_factors = next(iterations)
            # ‖R − XYᵀ‖² = ‖R‖² − 2·trace(XᵀR·Y) + trace(XᵀX·YᵀY)
            squared_error = math.fsum(
                [sum_squared_ratings, -2 * cross_term, *(user_gram * track_gram).flat]
            )
            errors.append(math.sqrt(max(0.0, squared_error) / (n_users * n_tracks)))
            converged = _has_converged(errors, settings.tolerance)
            if converged or len(errors) == settings.iterations:
                model = FactorModel(*get_factors(), settings.rank)
                return AlsFit(model, errors, converged, n_users, n_tracks)
            if progress:
                progress.commit(errors)


def als_fit_many(matrix: SparseMatrix, trials: Sequence[AlsSettings]) -> FactorModel:
    """Train one model per trial, sharing the joins across all ``trials``.

    The result concatenates the trials' factor vectors in the order given. All trials must run for
    the same, fixed number of iterations.
    """
    if {(trial.iterations, trial.tolerance) for trial in trials} != {
        (trials[0].iterations, None)
    }:
        raise ValueError("trials must share a fixed number of iterations")
    ranks = [trial.rank for trial in trials]
    blocks = [
        slice(end - rank, end) for rank, end in zip(ranks, itertools.accumulate(ranks))
    ]

    def invert_diagonal_blocks(joint_gram: np.ndarray, n_solved: int) -> np.ndarray:
        inverse = np.zeros_like(joint_gram)
        for trial, block in zip(trials, blocks):
            inverse[block, block] = ridge_inverse(
                joint_gram[block, block], trial.reg * n_solved
            )
        return inverse

    initial_features = F.concat(
        *[_random_vector(trial.rank, trial.seed) for trial in trials]
    )
    track_factors = checkpoint(
        _distinct_track_ids(matrix, sum(ranks)).withColumn("features", initial_features)
    )
    user_inverse_fn = functools.partial(
        invert_diagonal_blocks, n_solved=matrix.rows.size
    )
    track_inverse_fn = functools.partial(
        invert_diagonal_blocks, n_solved=matrix.columns.size
    )
    initial_inverse = user_inverse_fn(gram(track_factors, sum(ranks)))
    with AlternatingIterator(
        track_factors, initial_inverse, user_inverse_fn, track_inverse_fn
    ).over(matrix) as iterations:
        last_iteration = next(
            itertools.islice(iterations, trials[0].iterations - 1, None)
        )
        return FactorModel(*last_iteration.tables(), sum(ranks))


def _random_vector(rank: int, seed: int) -> Column:
    indices = F.sequence(F.lit(0), F.lit(rank - 1))
    return F.transform(
        indices, lambda index: seeded_uniform(f"als:{seed}", "track_id", index)
    )


def _distinct_track_ids(matrix: SparseMatrix, rank: int) -> DataFrame:
    """Return the distinct track IDs, with enough partitions to generate a vector for each."""
    n_partitions = matrix.sizing.tasks(matrix.columns.size * rank)
    return matrix.cells.select("track_id").distinct().repartition(n_partitions)


def _initial_vectors(
    matrix: SparseMatrix, settings: AlsSettings, warm_start: DataFrame | None
) -> DataFrame:
    tracks = _distinct_track_ids(matrix, settings.rank)
    if warm_start is None:
        return tracks.withColumn(
            "features", _random_vector(settings.rank, settings.seed)
        )
    joined = tracks.join(warm_start, "track_id", "left")
    return joined.select(
        "track_id", F.coalesce("features", zero_vector(settings.rank)).alias("features")
    )


def _has_converged(errors: Sequence[float], tolerance: float | None) -> bool:
    if tolerance is None or len(errors) < 2:
        return False
    return abs(errors[-1] - errors[-2]) <= tolerance * errors[-2]


class _TrainingCheckpoint:
    """Persists the track factors and errors of completed iterations so that training can resume.

    Checkpoints are keyed by a hash of the ratings, initial factors and settings, so a run with
    different inputs cannot load them.
    """

    def __init__(
        self, path: str, matrix: SparseMatrix, first: DataFrame, settings: AlsSettings
    ):
        hashes = matrix.cells.selectExpr("xxhash64(*) hash").union(
            first.selectExpr("xxhash64(*)")
        )
        checksum = hashes.selectExpr("bit_xor(hash)").collect()[0][0]
        self._path = f"{path}/{hashlib.sha256(f'{checksum}{settings}'.encode()).hexdigest()[:16]}"
        self._spark = first.sparkSession
        self._first = first

    def resume(self) -> tuple[DataFrame, list[float]]:
        state = read_record(self._spark, f"{self._path}/state")
        if state is None:
            return self._first, []
        return self._spark.read.parquet(state["tracks"]), state["errors"]

    def store(self, track_factors: DataFrame) -> DataFrame:
        return publish(track_factors, f"{self._path}/tracks")

    def commit(self, errors: list[float]) -> None:
        state = {
            "tracks": get_latest_version_dir(self._spark, f"{self._path}/tracks"),
            "errors": errors,
        }
        publish_record(self._spark, f"{self._path}/state", state)


def training_curve(spark: SparkSession, fit: AlsFit) -> DataFrame:
    """Return the ``rmse`` and ``converged`` flag per ``iteration``, with the overall ``mean_rmse``."""
    n_iterations = len(fit.errors)
    records = [
        (
            iteration,
            error,
            math.fsum(fit.errors) / n_iterations,
            fit.converged and iteration == n_iterations,
        )
        for iteration, error in enumerate(fit.errors, start=1)
    ]
    schema = "iteration int, rmse double, mean_rmse double, converged boolean"
    return create_small_dataframe(spark, records, schema)


def solve_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    solve_for: str,
    reg: float = REG_PARAM,
    rank: int = RANK,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Run one ALS half-step: solve each ``solve_for`` key's vector with the other side fixed.

    ``excluded_keys`` are omitted from the output but still count towards the ridge penalty, so the
    remaining vectors match those of a full solve.
    """
    n_keys = ratings.select(solve_for).distinct().count()
    solver = RidgeSolver.of(fixed_factors, solve_for, reg * n_keys, rank)
    return solver(
        ratings
        if excluded_keys is None
        else ratings.join(excluded_keys, solve_for, "left_anti")
    )
