"""Skew-aware vote aggregation over a sparse matrix, used to find each user's top columns.

A *request* pairs a user with one matrix row, and each entry of that row counts as a *vote* for its
column. In user-based models a neighbour votes for the tracks they rated; in item-based models a
rated track votes for similar tracks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.matrix import SparseMatrix
from earshot.operators.numbering import number_rows
from earshot.operators.skew import attach
from earshot.runtime import materialize

# A row is heavy if it has more entries than the average user's total vote count, or than fit in
# this many salt buckets.
_HEAVY_ROW_SALT_BUCKETS = 4

# Pre-sorting the votes of several heavy rows is worthwhile once this many users share that set.
_MIN_COHORT_USERS = 8

# Number of columns per page when fetching a cohort's columns.
_PAGE_SIZE = 8


class AggregationSpec(NamedTuple):
    """SQL expressions that aggregate votes, over the columns of a request and a matrix entry.

    ``measures`` maps an output name to a per-vote expression and an aggregate expression. The
    aggregate must also be able to merge its own partial results. Columns voted for by only one and
    the same row must rank by ascending ``lone_order``, then by ascending key.
    """

    measures: Mapping[str, tuple[str, str]]
    lone_order: str


class VoteVolume(NamedTuple):
    """Estimated vote and user counts, and the columns to partition the votes by."""

    n_votes: float
    n_listeners: int
    gather_by: Sequence[str]


def tally(
    matrix: SparseMatrix,
    requests: DataFrame,
    spec: AggregationSpec,
    n: int,
    turnout: VoteVolume,
) -> DataFrame:
    """Aggregate votes by ``listener`` and column, covering at least each user's top ``n`` columns.

    A heavy row, such as a shared account that is everyone's neighbour, would force every user to
    score its whole history. Users are therefore grouped into *cohorts* by their heavy rows, which
    are aggregated after the other rows and only where they can affect the top ``n``.
    """
    keys = ["listener", matrix.columns.key]

    def select_votes(pairs: DataFrame, *extra_cols: str) -> DataFrame:
        value_exprs = [
            f"{value_sql} AS {name}" for name, (value_sql, _) in spec.measures.items()
        ]
        return pairs.selectExpr(*keys, *extra_cols, *value_exprs)

    def aggregate_votes(votes: DataFrame, *extra_keys: str) -> DataFrame:
        agg_exprs = [
            F.expr(f"{agg_sql} AS {name}")
            for name, (_, agg_sql) in spec.measures.items()
        ]
        return votes.groupBy(*keys, *extra_keys).agg(*agg_exprs).drop(*extra_keys)

    def aggregate_pairs(pairs: DataFrame, *extra_keys: str) -> DataFrame:
        return aggregate_votes(select_votes(pairs, *extra_keys), *extra_keys)

    def expand_and_aggregate(request_subset: DataFrame) -> DataFrame:
        return matrix.expand(
            request_subset, turnout.gather_by, turnout.n_votes, aggregate_pairs
        )

    heavy_rows = _giants(matrix, turnout)
    if heavy_rows is None:
        return expand_and_aggregate(requests)

    row, requests = matrix.rows.key, materialize(requests)
    cohorts = materialize(_assign_cohorts(requests.join(heavy_rows, row), row))
    unskewed_totals = expand_and_aggregate(
        requests.join(cohorts, "listener", "left_anti")
    )
    skewed = requests.join(cohorts, "listener")
    is_heavy = F.expr(f"array_contains(_giants, {row})")
    light, heavy = (
        skewed.where(cond).select(*requests.columns) for cond in (~is_heavy, is_heavy)
    )

    light_totals = materialize(expand_and_aggregate(light))
    light_keys = light_totals.select(keys)
    cohort_columns = _paginate_cohort_votes(matrix, cohorts, spec.lone_order)
    votes = _giant_votes(
        matrix, cohort_columns, cohorts.drop("_giants"), light_keys, n, turnout
    )
    votes = select_votes(votes.join(heavy, ["listener", row]))
    return unskewed_totals.unionByName(aggregate_votes(light_totals.unionByName(votes)))


def _giants(matrix: SparseMatrix, turnout: VoteVolume) -> DataFrame | None:
    """Return the key and ``_length`` of each heavy row, or None if there are none."""
    avg_votes_per_user = turnout.n_votes / max(1, turnout.n_listeners)
    threshold = min(
        avg_votes_per_user, _HEAVY_ROW_SALT_BUCKETS * matrix.sizing.lane_rows
    )
    if matrix.rows.largest <= threshold:
        return None
    row_lengths = matrix.cells.groupBy(matrix.rows.key).agg(
        F.expr("count(*) AS _length")
    )
    return materialize(row_lengths.where(f"_length > {threshold}"))


def _assign_cohorts(heavy_requests: DataFrame, row: str) -> DataFrame:
    """Return each user's heavy rows (``_giants``) and their hash, the cohort id (``_panel``).

    If too few users share a set of heavy rows, only its longest row is kept.
    """
    longest_first = F.expr(
        f"sort_array(collect_list(struct(_length, {row})), false).{row}"
    )
    row_sets = heavy_requests.groupBy("listener").agg(longest_first.alias("_giants"))
    cohort_rows_sql = f"IF(count >= {_MIN_COHORT_USERS}, _giants, slice(_giants, 1, 1))"
    return attach(row_sets, row_sets.groupBy("_giants").count(), "_giants").selectExpr(
        "listener",
        f"{cohort_rows_sql} AS _giants",
        f"xxhash64({cohort_rows_sql}) AS _panel",
    )


def _paginate_cohort_votes(
    matrix: SparseMatrix, panels: DataFrame, lone_order: str
) -> DataFrame:
    """Return each cohort's columns and their ``_votes``, paginated in rank order per ``_kind``.

    Columns share a ``_kind`` group if the same single heavy row votes for them, or the same heavy
    rows with the same values. Within a group, the columns rank in the same order for every user.
    """
    row, column = matrix.rows.key, matrix.columns.key
    cohort_rows = panels.selectExpr("_panel", f"explode(_giants) AS {row}").distinct()
    group_id_sql = f"xxhash64(_panel, _votes.{row}, IF(size(_votes) > 1, _votes, NULL))"
    columns = (
        attach(matrix.cells, cohort_rows, row)
        .groupBy("_panel", column)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({row}, {matrix.value}))) AS _votes"
            ),
            F.expr(f"min({lone_order}) AS _order"),
        )
        .withColumn("_kind", F.expr(group_id_sql))
    )
    numbered = number_rows(
        columns, ["_kind", "_order", column], "_place", store=materialize
    )
    group_offsets = numbered.groupBy("_kind").agg(F.min("_place").alias("_start"))
    return materialize(
        attach(numbered, group_offsets, "_kind").selectExpr(
            "_panel",
            "_kind",
            f"(_place - _start) DIV {_PAGE_SIZE} AS _page",
            column,
            "_votes",
        )
    )


def _giant_votes(
    matrix: SparseMatrix,
    columns: DataFrame,
    panels: DataFrame,
    contested: DataFrame,
    n: int,
    turnout: VoteVolume,
) -> DataFrame:
    """Return the heavy-row votes that can affect each user's top ``n``.

    This includes all votes on ``contested`` columns, which also have votes from other rows. The
    remaining columns are scored by the cohort's rows alone, so only the first pages of each
    ``_kind`` group are needed: enough to leave ``n`` columns even if all of the group's contested
    columns fall in those pages.
    """
    column = matrix.columns.key
    group_keys = ["listener", "_kind"]
    overlap = materialize(
        contested.join(panels, "listener").join(columns, ["_panel", column])
    )
    page_limits = materialize(
        attach(panels, columns.select("_panel", "_kind").distinct(), "_panel")
        .join(overlap.groupBy(*group_keys).count(), group_keys, "left")
        .selectExpr(
            *group_keys, f"(coalesce(count, 0) + {n}) DIV {_PAGE_SIZE} AS _last_page"
        )
    )

    repartitioned = page_limits.repartition(
        matrix.sizing.tasks(turnout.n_votes), *group_keys
    )
    pages = repartitioned.withColumn(
        "_page", F.expr("explode(sequence(0, _last_page))")
    )
    head_votes = pages.join(columns, ["_kind", "_page"])
    tail_votes = overlap.join(page_limits, group_keys).where("_page > _last_page")
    return head_votes.unionByName(tail_votes).selectExpr(
        "listener", column, "inline(_votes)"
    )
