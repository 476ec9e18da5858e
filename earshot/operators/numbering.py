"""Consecutive row numbers without a single-partition sort.

Each task numbers its rows locally. The row count of each contiguous run, roughly one per task or
file split, is then used to compute the run's global offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.runtime import checkpoint, materialize, create_small_dataframe

# Up to this many runs, offsets are computed on the driver and broadcast; above it, on the cluster.
_GATHERED_RUNS = 20_000
_NUM_RUN_RANGES = 200


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    per: str | None = None,
    start: Mapping[object, int] | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Number rows from 0 in ascending order of ``order_by``, which must be a unique key.

    If ``per`` names a low-cardinality column, each of its values is numbered separately, from
    ``start[value]`` if given. By default the result is partitioned and sorted in that order.
    """
    group_cols = [per] if per else []
    sorted_df = df.orderBy(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    numbered = number_runs(
        sorted_df, ["_range"], output_col, [F.col("_range")], group_cols, store
    )
    offsets = [
        F.when(F.col(per) == value, offset) for value, offset in (start or {}).items()
    ]
    return numbered.select(
        *df.columns,
        (F.col(output_col) + F.coalesce(*offsets, F.lit(0))).alias(output_col),
    )


def number_runs(
    df: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    run_order: Sequence[Column],
    group_cols: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Number each group's rows in physical order, with runs ordered by ``run_order``.

    ``run_cols`` must identify runs: contiguous sequences of rows within one partition.
    """
    # Partitioning can change when a plan is recomputed, so persist the rows before counting them.
    indexed = store(df.withColumn("_position", F.monotonically_increasing_id()))
    keys = [*group_cols, *run_cols]
    runs = indexed.groupBy(*keys).agg(
        F.expr("min(_position) _first"), F.expr("count(*) _n")
    )
    runs = runs.withColumn("_order", F.struct(*run_order))

    collected_runs = runs.limit(_GATHERED_RUNS + 1).collect()
    if len(collected_runs) > _GATHERED_RUNS:
        offsets = _distributed_run_offsets(runs, group_cols).select(*keys, "_shift")
    else:
        group_counts, records = Counter(), []
        for run in sorted(collected_runs, key=lambda run: run["_order"]):
            records.append(
                (
                    *run[: len(keys)],
                    group_counts[run[: len(group_cols)]] - run["_first"],
                )
            )
            group_counts[run[: len(group_cols)]] += run["_n"]
        schema = runs.selectExpr(*keys, "_n AS _shift").schema
        offsets = F.broadcast(create_small_dataframe(df.sparkSession, records, schema))
    return indexed.join(offsets, keys).selectExpr(
        *df.columns, f"_position + _shift AS {output_col}"
    )


def _distributed_run_offsets(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute run offsets with prefix sums within, then across, a fixed number of partitions."""
    partitioned = runs.repartitionByRange(_NUM_RUN_RANGES, "_order")
    partitioned = materialize(partitioned.withColumn("_part", F.spark_partition_id()))

    def prefix_sum(*partition_by: str, order_by: str) -> Column:
        return F.sum("_n").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("_n")

    totals = partitioned.groupBy(*group_cols, "_part").agg(F.sum("_n").alias("_n"))
    starts = totals.select(
        *group_cols, "_part", prefix_sum(*group_cols, order_by="_part").alias("_start")
    )
    offset = (
        F.col("_start")
        + prefix_sum(*group_cols, "_part", order_by="_order")
        - F.col("_first")
    )
    return partitioned.join(starts, [*group_cols, "_part"]).withColumn("_shift", offset)
