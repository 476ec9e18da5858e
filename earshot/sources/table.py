"""Parquet tables written in numbered batches, called steps, with exactly-once semantics.

Each step commits one version of the output; see `earshot.sources.versions`. Writes are idempotent
per step, so a job that updates several tables can safely retry its last step after a restart.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from earshot.operators.skew import skew_safe_semi_join
from earshot.sources.partitions import PartitionLayout, partitions_in, read_directories
from earshot.sources.versions import write_version, iter_complete_versions, read_record

BUCKETS_SETTING = "spark.earshot.tableBuckets"


class AppendOnlyTable:
    """A table that each step appends to without reading existing data."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._folders = dict(iter_complete_versions(spark, path))

    def has(self, step: int) -> bool:
        """Return whether ``step`` has been committed."""
        return step in self._folders

    def next_step(self) -> int:
        """Return the step after the last committed one, or 0 for a new table."""
        return max(self._folders, default=-1) + 1

    def write(
        self, df: DataFrame, step: int, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Append ``df`` unless ``step`` is already committed, and return the step's stored rows."""
        if not self.has(step):
            df = df.to(self.schema)
            writer = layout.writer(df) if layout else df.write.format("parquet")
            self._folders[step] = write_version(self.spark, self.path, writer, step)
        return self.written(step)

    def written(self, step: int) -> DataFrame:
        """Return the rows written by ``step``, or an empty DataFrame if it is not committed."""
        step_dirs = [self._folders[step]] if self.has(step) else []
        return read_directories(self.spark, step_dirs, self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all committed steps."""
        return read_directories(self.spark, self._folders.values(), self.schema)


class DeduplicatedTable(AppendOnlyTable):
    """An append-only table deduplicated on ``key``, regardless of how late duplicates arrive.

    Rows with the same key must have the same ``time``, as only that week is checked for duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], time: str
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._by_week = PartitionLayout(time)
        self._weeks_in = functools.cache(functools.partial(partitions_in, spark))

    def add(self, df: DataFrame, step: int) -> DataFrame:
        """Append one row per new key and return the inserted rows, read back from storage."""
        weeks = self._by_week.partitions_of(df)
        step_dirs = self._folders.values()
        week_dirs = (
            f"{path}/{week}"
            for path in step_dirs
            for week in weeks & self._weeks_in(path)
        )
        existing_df = read_directories(self.spark, week_dirs, self.schema)
        new_df = (
            df.to(self.schema)
            .dropDuplicates(self.key)
            .join(existing_df, self.key, "left_anti")
        )
        return self.write(new_df, step, self._by_week)


class KeyedTable:
    """An upsert table with one row per ``key``. Each step reads and rewrites only affected partitions.

    If the first key column is a date or timestamp, the table is partitioned by week. Otherwise it is
    hash-partitioned, with the bucket count sized from the first step's rows and no lower than
    ``spark.earshot.tableBuckets``. A manifest records the last step and each partition's directory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._last = read_record(spark, path) or {
            "step": -1,
            "changes": [],
            "partitions": {},
        }

    def has(self, step: int) -> bool:
        """Return whether ``step`` or a later step has been committed."""
        return step <= self._last["step"]

    def next_step(self) -> int:
        """Return the step after the last committed one, or 0 for a new table."""
        return self._last["step"] + 1

    def note(self) -> object:
        """Return the metadata committed as the last step's ``note``."""
        return json.loads(self._last.get("note", "null"))

    def changes(self) -> DataFrame:
        """Return the rows inserted or updated by the last step."""
        if self._last.get("marked"):
            return self._marked(self._last["changes"])
        return read_directories(self.spark, self._last["changes"], self.schema)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on the key columns it contains."""
        partitions = self._last["partitions"].keys()
        if partitions and matching is not None and self.key[0] in matching.columns:
            partitions &= PartitionLayout(*self._last["layout"]).partitions_of(matching)
        df = self._partitions(partitions)
        return df if matching is None else skew_safe_semi_join(df, matching)

    def write(
        self, df: DataFrame, step: int, note: object = None, replace: bool = False
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the table's `changes`.

        ``note`` is JSON-serializable metadata stored with the commit. ``replace`` overwrites the table.
        """
        if self.has(step):
            return self.changes()
        data_dir = f"{self.path}/rows/{uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(f"{data_dir}/changes")
        changes_df = read_directories(self.spark, [f"{data_dir}/changes"], self.schema)

        base_partitions = {} if replace else self._last["partitions"]
        if base_partitions:
            existing_df, layout = self.around(changes_df)
            writer = layout.writer_in_place(
                self._merge(existing_df, changes_df, layout)
            )
        else:
            layout = self._layout_for(changes_df)
            writer = layout.writer(changes_df)
        writer.save(f"{data_dir}/merged")

        manifest = {"step": step, "layout": layout, "changes": [f"{data_dir}/changes"]}
        self._commit(manifest, note, base_partitions, f"{data_dir}/merged")
        return changes_df

    def around(self, df: DataFrame) -> tuple[DataFrame, PartitionLayout]:
        """Return all existing rows in the partitions that ``df`` maps to, and the table's layout."""
        if not (partitions := self._last["partitions"].keys()):
            return self._partitions(partitions), self._layout_for(df)
        layout = PartitionLayout(*self._last["layout"])
        return self._partitions(partitions & layout.partitions_of(df)), layout

    def rewrite(
        self,
        partitioned_df: DataFrame,
        layout: PartitionLayout,
        step: int,
        note: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Overwrite whole partitions without a shuffle and return the table's `changes`.

        The input must already be partitioned by ``part`` and have an ``is_changed`` column.
        ``note`` is called on the changed rows before the commit to compute the step's metadata.
        """
        if self.has(step):
            return self.changes()
        data_dir = f"{self.path}/rows/{uuid.uuid4().hex}/merged"
        layout.writer_in_place(
            partitioned_df.select(*self.schema.names, "is_changed", "part")
        ).save(data_dir)
        changes_df = self._marked([data_dir])
        manifest = {
            "step": step,
            "layout": layout,
            "changes": [data_dir],
            "marked": True,
        }
        self._commit(
            manifest,
            note(changes_df) if note else None,
            self._last["partitions"],
            data_dir,
        )
        return changes_df

    def _merge(
        self, existing_df: DataFrame, changes_df: DataFrame, layout: PartitionLayout
    ) -> DataFrame:
        """Merge in the changes, using one shuffle to partition by ``part`` and drop superseded rows."""
        union_df = existing_df.selectExpr("*", "false AS _is_new").union(
            changes_df.selectExpr("*", "true")
        )
        partitioned_df = union_df.withColumn("part", layout.part).repartitionByRange(
            "part", *self.key
        )
        is_upsert = F.expr(
            " AND ".join(["_is_new", *(f"{name} IS NOT NULL" for name in self.key)])
        )
        is_replaced = F.max(is_upsert).over(Window.partitionBy("part", *self.key))
        merged_df = partitioned_df.withColumn("_is_replaced", is_replaced).where(
            "_is_new OR NOT _is_replaced"
        )
        return merged_df.drop("_is_new", "_is_replaced")

    def _commit(
        self, manifest: dict, note: object, base_partitions: dict, data_dir: str
    ) -> None:
        new_partitions = dict.fromkeys(partitions_in(self.spark, data_dir), data_dir)
        manifest = manifest | {
            "note": json.dumps(note),
            "partitions": base_partitions | new_partitions,
        }
        write_version(self.spark, self.path, json.dumps(manifest), manifest["step"])
        self._last = manifest

    def _marked(self, data_dirs: list[str]) -> DataFrame:
        schema = StructType([*self.schema]).add("is_changed", "boolean")
        return (
            read_directories(self.spark, data_dirs, schema)
            .where("is_changed")
            .drop("is_changed")
        )

    def _partitions(self, names: set[str]) -> DataFrame:
        partition_dirs = (f"{self._last['partitions'][name]}/{name}" for name in names)
        return read_directories(self.spark, partition_dirs, self.schema)

    def _layout_for(self, df: DataFrame) -> PartitionLayout:
        if isinstance(self.schema[self.key[0]].dataType, DateType | TimestampNTZType):
            return PartitionLayout(self.key[0])
        return PartitionLayout.fitting(
            df, self.key[0], int(self.spark.conf.get(BUCKETS_SETTING, "1"))
        )
