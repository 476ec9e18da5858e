"""Block join of wide rows to the many requests that reference them, without a copy per request.

Requests are batched into lists. Lists with largely overlapping keys share a *block*. Each wide row
is shuffled once per block and matched to its requests within the task. Block assignment affects
only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.skew import Sizing, attach
from earshot.runtime import materialize

BLOCK_COL = "_block"

_BLOCKS_PER_TASK = 4

# Number of smallest key hashes kept in each list's bottom-k sketch.
_SKETCH_SIZE = 8


def join_in_blocks(
    requests: DataFrame,
    packed: DataFrame,
    keys: Sequence[str],
    limits: Sizing,
    cost: str,
) -> DataFrame:
    """Explode the materialized ``_list`` column and join each struct to ``packed`` on ``keys``.

    ``cost`` is a SQL expression for the number of operations per struct. A list is never split
    across blocks, and the result is partitioned by `BLOCK_COL`.
    """
    assigned, n_partitions = assign_blocks(requests, keys, limits, cost)
    block_keys = (
        assigned.selectExpr(BLOCK_COL, "inline(_list)")
        .select(BLOCK_COL, *keys)
        .distinct()
    )
    # Each block requests a key at most once, so the wide rows can keep their existing partitioning.
    payloads = block_keys.join(packed, list(keys)).withColumnsRenamed(
        {key: f"_sent_{key}" for key in keys}
    )
    combined = payloads.unionByName(
        assigned.withColumn("_asks", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(BLOCK_COL, *keys).orderBy("_asks")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_columns = {
        name: F.first(name).over(window) for name in packed.columns if name not in keys
    }
    return (
        combined.repartition(n_partitions, BLOCK_COL)
        .selectExpr("*", "inline_outer(_list)")
        .withColumns({key: F.coalesce(key, f"_sent_{key}") for key in keys})
        .withColumns(filled_columns)
        .where("_asks")
    )


def assign_blocks(
    requests: DataFrame, keys: Sequence[str], limits: Sizing, cost: str
) -> tuple[DataFrame, int]:
    """Return the request lists with `BLOCK_COL` added, and the number of partitions to use.

    Lists are grouped by MinHash (``_taste``). Each sketched key votes for the lowest MinHash among
    the lists whose sketch contains it, and groups with the same most common vote form a cluster
    (``_family``). Oversized groups and clusters are split across blocks.
    """
    list_cost = F.expr(f"double(size(_list.{keys[0]})) * ({cost})")
    total_cost = requests.agg(F.sum(list_cost)).first()[0] or 0
    n_partitions = limits.tasks(total_cost)
    row_hash = F.xxhash64(
        *requests.drop("_list").columns, *(f"_list.{key}" for key in keys)
    )
    # Clustering by MinHash is not worth the overhead when the work fits in a single task.
    if total_cost <= limits.task_rows:
        return (
            requests.withColumn(
                BLOCK_COL, F.pmod(row_hash, F.lit(_BLOCKS_PER_TASK * n_partitions))
            ),
            n_partitions,
        )

    target_block_cost = total_cost / (_BLOCKS_PER_TASK * n_partitions)
    hashes = f"sort_array(transform(_list.{keys[0]}, key -> xxhash64(key)))"
    sketched = requests.withColumns(
        {"_sketch": F.slice(F.expr(hashes), 1, _SKETCH_SIZE), "_work": list_cost}
    )
    sketched = sketched.withColumn("_taste", F.get("_sketch", 0))
    sketch_entries = sketched.selectExpr(
        "_taste", "_work", "posexplode(_sketch) AS (_at, _hash)"
    )
    votes = sketch_entries.groupBy("_hash").agg(F.min("_taste").alias("_lowest"))
    minhash_groups = (
        attach(sketch_entries, votes, "_hash")
        .groupBy("_taste")
        .agg(
            F.mode("_lowest", True).alias("_family"),
            F.expr("sum(IF(_at = 0, _work, 0)) _own"),
        )
    )
    cluster_costs = minhash_groups.groupBy("_family").agg(F.sum("_own").alias("_all"))
    n_group_blocks, n_cluster_blocks = (
        F.floor(F.col(name) / target_block_cost) + 1 for name in ("_own", "_all")
    )
    cluster_block = F.xxhash64("_family", F.pmod("_taste", n_cluster_blocks))
    base_block = (
        F.when(n_group_blocks > 1, F.col("_taste"))
        .otherwise(cluster_block)
        .alias("_base")
    )
    assignments = attach(minhash_groups, cluster_costs, "_family").select(
        "_taste", base_block, n_group_blocks.alias("_n_blocks")
    )
    assignments = materialize(assignments)

    columns = [
        *requests.columns,
        F.xxhash64("_base", F.pmod(row_hash, "_n_blocks")).alias(BLOCK_COL),
    ]
    if limits.can_broadcast(assignments.count(), 48):
        return (
            sketched.join(F.broadcast(assignments), "_taste", "left").select(columns),
            n_partitions,
        )
    return (
        materialize(sketched.join(assignments, "_taste", "left").select(columns)),
        n_partitions,
    )
