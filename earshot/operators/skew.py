"""Data skew handling, to balance tasks when one user or track has a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_TASK_ROWS = 20_000
_MAX_TASKS = 200_000
_ROW_OVERHEAD_BYTES = 24

# Cap the number of salted keys so that the list of them can always be broadcast.
_MAX_SPLIT_KEYS = 1_000_000


@dataclass(frozen=True)
class Sizing:
    """Size thresholds for query planning. They affect how a result is computed, never the result.

    They can be set in the session config as ``spark.earshot.laneRows``, ``.broadcastBytes`` and
    ``.taskRows``.
    """

    lane_rows: int
    broadcast_bytes: int
    task_rows: int
    cores: int

    @classmethod
    def of(cls, spark: SparkSession) -> Sizing:
        """Read the limits from the session config."""
        return cls(
            lane_rows=int(spark.conf.get("spark.earshot.laneRows", "2048")),
            broadcast_bytes=int(
                spark.conf.get("spark.earshot.broadcastBytes", str(64 << 20))
            ),
            task_rows=int(spark.conf.get("spark.earshot.taskRows", "4000000")),
            cores=spark.sparkContext.defaultParallelism,
        )

    def can_broadcast(self, n_rows: int, row_bytes: int) -> bool:
        """Return whether a table with this known row count is small enough to broadcast."""
        return n_rows * row_bytes <= self.broadcast_bytes

    def tasks(self, n_rows: float) -> int:
        """Return the number of tasks for a stage that processes ``n_rows`` rows.

        Adaptive query execution (AQE) sizes tasks by their input, which gives too few for a stage
        that multiplies rows. The minimum is two, so small and large inputs get the same plan shape.
        """
        tasks_to_fill_cores = min(self.cores, math.ceil(n_rows / _MIN_TASK_ROWS))
        return min(
            _MAX_TASKS, max(2, tasks_to_fill_cores, math.ceil(n_rows / self.task_rows))
        )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that have more than ``lane_rows`` of the ``total_rows``.

    A hot key's rows are spread over enough salt buckets (*lanes*) to keep each near ``lane_rows``;
    every other key gets salt 0. ``counts`` holds the hot keys with their ``n_rows``, and is None if
    there are no hot keys. In that case no salt column is added.
    """

    key: str
    lane_rows: int
    total_rows: int
    counts: DataFrame | None = None

    @property
    def lane(self) -> list[str]:
        """The salt column name as a list, which is empty if there are no hot keys."""
        return [] if self.counts is None else [f"{self.key}_lane"]

    @property
    def columns(self) -> list[str]:
        """The key and salt columns, to join or group by in place of the key alone."""
        return [self.key, *self.lane]

    def salt(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the column ``by``."""
        return self._with_lane(rows, F.pmod(F.xxhash64(by), self._n_lanes()))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets, to join with the output of `salt`."""
        return self._with_lane(
            rows, F.explode(F.sequence(F.lit(0), self._n_lanes() - 1))
        )

    def split_keys(self, key: str, size: str) -> DataFrame:
        """Return the salted keys and row counts as ``key`` and ``size``, with a broadcast hint."""
        return F.broadcast(
            self.counts.where(f"n_rows > {self._width()}").toDF(key, size)
        )

    def apart(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those whose ``key`` has one salt bucket and those with several."""
        salted_keys = self.split_keys(key, "_n_rows")
        return rows.join(salted_keys, key, "left_anti"), rows.join(
            salted_keys, key, "left_semi"
        )

    def _width(self) -> int:
        """Return the rows per salt bucket, increased on huge inputs to cap the salted key count."""
        return max(self.lane_rows, math.ceil(self.total_rows / _MAX_SPLIT_KEYS))

    def _n_lanes(self) -> Column:
        return F.expr(f"coalesce(ceil(_n_rows / {self._width()}), 1)")

    def _with_lane(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        if self.counts is None:
            return rows
        joined = rows.join(self.split_keys(self.key, "_n_rows"), self.key, "left")
        return joined.select(*rows.columns, salt_expr.alias(*self.lane))


def create_local_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame from a numeric Arrow table, with a broadcast hint if it is small enough."""
    df = spark.createDataFrame(table)
    can_broadcast = Sizing.of(spark).can_broadcast(
        len(table), 8 * table.num_columns + _ROW_OVERHEAD_BYTES
    )
    return F.broadcast(df) if can_broadcast else df


def attach(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how="inner"
) -> DataFrame:
    """Join a per-key aggregate back to rows whose keys may be skewed.

    AQE splits a skewed join only if both sides come directly from a shuffle, which an aggregate on
    the join key does not. The rebalance hint adds that shuffle, at the cost of moving one row per
    key.
    """
    return rows.join(
        per_key.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def skew_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``. Both sides may be skewed."""
    return attach(rows, keys.distinct(), keys.columns, "left_semi").select(
        *rows.columns
    )


def tiled(
    left: DataFrame, right: DataFrame, by: str, side: int
) -> tuple[DataFrame, DataFrame]:
    """Partition each group's cross join into tiles, so each left-right pair is in exactly one.

    Rows must carry their group's size on each side as ``n_left`` and ``n_right``. Each tile,
    identified by ``tile_row`` and ``tile_column``, gets about ``side`` rows from each input,
    regardless of group size.
    """
    n_tile_rows, n_tile_columns = (
        F.expr(f"greatest(1, ceil({n} / {side}))") for n in ("n_left", "n_right")
    )

    def assign_tiles(
        rows: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(by), n_salts))
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated.drop("n_left", "n_right")

    return (
        assign_tiles(left, "tile_row", n_tile_rows, "tile_column", n_tile_columns),
        assign_tiles(right, "tile_column", n_tile_columns, "tile_row", n_tile_rows),
    )
