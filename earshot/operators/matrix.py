"""A sparse matrix stored as a DataFrame of cells, with statistics for sizing query plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from earshot.operators.blocks import BLOCK_COL, join_in_blocks
from earshot.operators.skew import HotKeys, Sizing
from earshot.runtime import materialize

# Size of a cell in a broadcast hash table, excluding its keys.
_CELL_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class AxisStats:
    """Statistics for the row or column axis of a matrix.

    ``size`` is the number of distinct keys and ``largest`` the maximum cell count per key.
    ``overlap`` estimates the cost of self-joining the cells within each key's salt buckets.
    """

    key: str
    size: int
    largest: int
    overlap: float
    hot: HotKeys


@dataclass(frozen=True)
class SparseMatrix:
    """Materialized cells with one ``value`` per key pair, by default users by tracks."""

    cells: DataFrame
    rows: AxisStats
    columns: AxisStats
    value: str
    n_cells: int
    cell_bytes: int
    sizing: Sizing

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        row: str = "user_id",
        column: str = "track_id",
        value: str = "rating",
        limits: Sizing | None = None,
    ) -> SparseMatrix:
        """Materialize the cells, which must have no nulls or duplicates, and detect hot keys."""
        limits = limits or Sizing.of(cells.sparkSession)
        cells = materialize(cells.select(row, column, value))
        degrees = cells.groupingSets([[row], [column]], row, column).agg(
            F.expr("count(*) n_rows")
        )
        degrees = materialize(degrees)
        axis_stats = degrees.agg(
            *[_axis_stats_expr(key, limits) for key in (row, column)]
        ).collect()[0]
        is_skewed = any(stats.largest > limits.lane_rows for stats in axis_stats)
        hot_counts = (
            materialize(degrees.where(f"n_rows > {limits.lane_rows}"))
            if is_skewed
            else None
        )

        def build_axis(key: str, stats: Row) -> AxisStats:
            has_hot_keys = stats.largest > limits.lane_rows
            counts = hot_counts.select(key, "n_rows").dropna() if has_hot_keys else None
            hot_keys = HotKeys(key, limits.lane_rows, stats.n_cells, counts)
            return AxisStats(key, stats.size, stats.largest, stats.overlap, hot_keys)

        cell_bytes = _CELL_OVERHEAD_BYTES + sum(stats.key_bytes for stats in axis_stats)
        axes = map(build_axis, (row, column), axis_stats)
        return cls(cells, *axes, value, axis_stats[0].n_cells, cell_bytes, limits)

    def restricted(self, cells: DataFrame) -> SparseMatrix:
        """Build a matrix from a subset of the cells, materializing it and recomputing stats."""
        return self.of(cells, self.rows.key, self.columns.key, self.value, self.sizing)

    def transposed(self) -> SparseMatrix:
        """Return the matrix with rows and columns swapped."""
        return replace(self, rows=self.columns, columns=self.rows)

    def broadcast_if_small(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table of at most one row per cell, if the matrix is small."""
        return F.broadcast(rows) if self.is_small() else rows

    def look_up(
        self, probes: DataFrame, cells: DataFrame, on: list[str], n_probes: float
    ) -> DataFrame:
        """Join about ``n_probes`` rows to a table of at most one row per cell, on both its keys.

        The probe side is far larger, so a hash join built on the cells avoids sorting it.
        """
        if self.is_small():
            return probes.join(F.broadcast(cells), on)
        n_partitions = self.sizing.tasks(n_probes + self.n_cells)
        build_side = cells.repartition(n_partitions, *on).hint("shuffle_hash")
        return probes.repartition(n_partitions, *on).join(build_side, on)

    def expand(
        self,
        requests: DataFrame,
        partition_cols: Sequence[str],
        n_results: float,
        aggregate: Callable[..., DataFrame],
        after: str | None = None,
    ) -> DataFrame:
        """Join ``requests`` to the cells of the matrix rows they reference, then aggregate.

        Equivalent to ``aggregate(requests.join(cells, row key))``, partitioned by
        ``partition_cols`` (a query key and an optional salt) and sized for about ``n_results``
        rows. Each matrix row is packed into arrays per salt bucket and exploded after the join.

        ``aggregate(rows, *extra_keys)`` must group by the query key, its other grouping columns
        and ``extra_keys``, then drop ``extra_keys``. This lets it consume the joined rows in the
        task that produces them. Unless the whole result is small, only the partial aggregates of
        query keys that span several salt buckets are shuffled.

        If ``after`` names a request column, each request matches only cells with a greater key.
        """
        hot_keys, column = self.rows.hot, self.columns.key
        cell_list = F.collect_list(F.struct(column, self.value))
        packed = (
            hot_keys.salt(self.cells, by=column)
            .groupBy(*hot_keys.columns)
            .agg((F.sort_array(cell_list) if after else cell_list).alias("_cells"))
            .selectExpr(
                *hot_keys.columns,
                f"_cells.{column} _keys",
                f"_cells.{self.value} _values",
            )
        )
        requests, query_key = hot_keys.replicate(requests), partition_cols[0]

        def explode_cells(joined: DataFrame, *extra_cols: str) -> DataFrame:
            keys, value = "_keys", "_values[_index]"
            if after:
                joined = joined.withColumn(
                    "_skip", F.expr(f"int(array_position(_keys, {after}))")
                )
                keys = "slice(_keys, _skip + 1, size(_keys))"
                value = "_values[_skip + _index]"
            rows = joined.selectExpr("*", f"posexplode({keys}) AS (_index, {column})")
            rows = rows.selectExpr(
                *requests.columns, *extra_cols, column, f"{value} AS {self.value}"
            )
            return rows.where(f"{column} > {after}") if after else rows

        if self.is_small():
            partitioned = requests.repartition(
                self.sizing.tasks(n_results), *partition_cols
            )
            return aggregate(
                explode_cells(partitioned.join(F.broadcast(packed), hot_keys.columns))
            )

        request_list = F.collect_list(
            F.struct(*requests.drop(query_key).columns)
        ).alias("_list")
        grouped = materialize(
            requests.groupBy(*partition_cols)
            .agg(request_list)
            .select(query_key, "_list")
        )
        (n_requests,) = grouped.selectExpr(f"sum(size(_list.{hot_keys.key}))").first()
        cost = f"{n_results / (n_requests or 1)}D"

        def join_and_aggregate(subset: DataFrame, *extra_keys: str) -> DataFrame:
            joined = join_in_blocks(subset, packed, hot_keys.columns, self.sizing, cost)
            return aggregate(explode_cells(joined, *extra_keys), *extra_keys)

        is_salted = len(partition_cols) > 1
        if is_salted and n_results <= self.sizing.task_rows:
            return join_and_aggregate(grouped)
        salted_keys = self._repeated(grouped, query_key) if is_salted else None
        if salted_keys is None:
            return join_and_aggregate(grouped, BLOCK_COL)
        unsalted, salted = (
            grouped.join(salted_keys, query_key, how)
            for how in ("left_anti", "left_semi")
        )
        return join_and_aggregate(unsalted, BLOCK_COL).unionByName(
            join_and_aggregate(materialize(salted))
        )

    def _repeated(self, rows: DataFrame, key: str) -> DataFrame | None:
        """Return the keys that appear in more than one row, or ``None`` if there are none."""
        keys = materialize(rows.groupBy(key).count().where("count > 1").select(key))
        if not (n_keys := keys.count()):
            return None
        return (
            F.broadcast(keys)
            if self.sizing.can_broadcast(n_keys, self.cell_bytes)
            else keys
        )

    def is_small(self) -> bool:
        """Return whether the matrix is small enough to broadcast, based on its cell count."""
        return self.sizing.can_broadcast(self.n_cells, self.cell_bytes)


def _axis_stats_expr(key: str, limits: Sizing) -> Column:
    """Build the aggregate for one axis's statistics from the per-key ``n_rows`` of both axes."""
    filter_sql = f"FILTER (WHERE {key} IS NOT NULL)"
    return F.expr(f"""struct(
            count({key}) AS size,
            coalesce(sum(n_rows) {filter_sql}, 0) AS n_cells,
            coalesce(max(n_rows) {filter_sql}, 0) AS largest,
            coalesce(sum(double(n_rows) * least(n_rows, {limits.lane_rows})) {filter_sql}, 0) AS overlap,
            coalesce(max(IF(typeof({key}) = 'string', 8 + octet_length({key}), 8)), 8) AS key_bytes
        )""")
