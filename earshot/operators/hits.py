"""Per-user profiles of rated popular tracks, stored as a bitmap and a rating map.

A track is popular (a "hit" in column names) if it has too many users to self-join. This includes
every hot key. Smaller tracks are cheap only while they are rare, so they also count as popular
when they dominate the matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.matrix import SparseMatrix
from earshot.operators.numbering import number_rows
from earshot.runtime import materialize

# Maximum number of 64-bit words per bitmap. Beyond this capacity, popular tracks share bits.
_MAX_WORDS = 16

# If the mean self-join fan-out per rating exceeds this, every track with more users is popular.
_BUSY_AUDIENCE = 512


def has_popular_tracks(matrix: SparseMatrix) -> bool:
    """Return whether the matrix contains any popular track."""
    return matrix.columns.hot.counts is not None or _has_high_overlap(matrix)


def _has_high_overlap(matrix: SparseMatrix) -> bool:
    return matrix.columns.overlap > _BUSY_AUDIENCE * matrix.n_cells


def _popular_track_counts(matrix: SparseMatrix) -> DataFrame:
    """Return each popular track with its rating count, ``n_rows``."""
    if not _has_high_overlap(matrix):
        return matrix.columns.hot.counts
    counts = matrix.cells.groupBy(matrix.columns.key).agg(F.count("*").alias("n_rows"))
    return materialize(counts.where(f"n_rows > {_BUSY_AUDIENCE}"))


@dataclass(frozen=True)
class PopularTracks:
    """``numbers`` maps the ``count`` popular tracks to a zero-based ``hit`` index, rarest first.

    ``profiles`` has one row per ``user`` who rated any of them: the count ``n_hits``, a ``bitmap``,
    the number of bit collisions ``n_folded``, and a ``ratings`` map sorted by index. Users whose
    history is too large for one row are flagged ``is_giant``, and their ratings are omitted.

    ``n_cells`` and ``overlap`` are the popular tracks' part of the cell count and column overlap.
    """

    matrix: SparseMatrix
    numbers: DataFrame
    profiles: DataFrame
    count: int
    n_words: int
    n_cells: int
    overlap: float

    @classmethod
    def of(cls, matrix: SparseMatrix) -> PopularTracks:
        """Build the user profiles. The matrix must satisfy `has_popular_tracks`."""
        user_col = matrix.rows.key
        track_col = matrix.columns.key
        track_counts = _popular_track_counts(matrix)
        overlap_sql = f"sum(double(n_rows) * least(n_rows, {matrix.sizing.lane_rows}))"
        n_popular, n_cells, overlap = track_counts.selectExpr(
            "count(*)", "sum(n_rows)", overlap_sql
        ).first()
        track_indices = number_rows(
            track_counts, ["n_rows", track_col], "hit", store=materialize
        ).drop("n_rows")
        if matrix.sizing.can_broadcast(n_popular, matrix.cell_bytes):
            track_indices = F.broadcast(track_indices)

        cells = matrix.cells.join(track_indices, track_col)
        hot_users = matrix.rows.hot.counts
        if hot_users is None:
            cells = cells.withColumn("is_giant", F.lit(False))
        else:
            cells = cells.join(hot_users, user_col, "left").withColumn(
                "is_giant", F.isnotnull("n_rows")
            )
        n_words = min(_MAX_WORDS, math.ceil(n_popular / 64))
        word_exprs = (
            f"bit_or(IF(hit DIV 64 % {n_words} = {word}, shiftleft(1L, int(hit % 64)), 0L))"
            for word in range(n_words)
        )
        rating_sql = f"IF(is_giant, NULL, struct(hit, double({matrix.value})))"
        profiles = cells.groupBy(F.col(user_col).alias("user"), "is_giant").agg(
            F.expr("count(*) AS n_hits"),
            F.expr(f"array({', '.join(word_exprs)}) AS bitmap"),
            F.expr(
                f"map_from_entries(sort_array(collect_list({rating_sql}))) AS ratings"
            ),
        )
        bit_count_sql = " + ".join(
            f"bit_count(bitmap[{word}])" for word in range(n_words)
        )
        profiles = materialize(
            profiles.withColumn("n_folded", F.expr(f"n_hits - ({bit_count_sql})"))
        )
        return cls(
            matrix, track_indices, profiles, n_popular, n_words, n_cells, overlap
        )

    @property
    def is_exact(self) -> bool:
        """Whether every popular track has its own bit, so there are no collisions."""
        return self.count <= 64 * self.n_words

    def among(self, cells: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter ``cells`` to popular tracks, or exclude those tracks with ``left_anti``."""
        return cells.join(self.numbers, self.matrix.columns.key, how).select(
            *cells.columns
        )

    def as_side(self, side: str, *columns: str) -> DataFrame:
        """Select the user and the given profile columns, suffixed for one side of a pair."""
        aliased = self.profiles.selectExpr(
            *(f"{name} {name}_{side}" for name in ("user", *columns))
        )
        n_profiles = min(self.n_cells, self.matrix.rows.size)
        n_bytes = (
            16 * self.n_cells
            + (self.matrix.cell_bytes + 64 + 8 * self.n_words) * n_profiles
        )
        return (
            F.broadcast(aliased)
            if self.matrix.sizing.can_broadcast(n_bytes, 1)
            else aliased
        )

    def most_shared(
        self, word: Callable[[str, int], str], n_collisions: Callable[[str], str]
    ) -> str:
        """Build SQL for an upper bound on the popular tracks shared by sides ``a`` and ``b``.

        The callbacks return SQL for each side's fields. The bound is exact if `is_exact` is true.
        """
        counts = (
            f"bit_count({word('a', n)} & {word('b', n)})" for n in range(self.n_words)
        )
        return f"{' + '.join(counts)} + least({n_collisions('a')}, {n_collisions('b')})"
