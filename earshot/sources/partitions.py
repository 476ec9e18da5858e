"""Parquet tables partitioned by key, so that lookups can use partition pruning."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.operators.skew import skew_safe_semi_join
from earshot.runtime import create_small_dataframe
from earshot.sources import filesystem
from earshot.sources.versions import write_version

BUCKET_ROWS_SETTING = "spark.earshot.bucketRows"

_MAX_BUCKETS = 1 << 16

# Up to this many keys are pushed down to the scan as an IN filter, which also skips row groups.
_MAX_LISTED_KEYS = 2000


class PartitionLayout(NamedTuple):
    """Partitioning scheme: hash ``key`` into ``n_buckets``, or partition by week if that is None."""

    key: str
    n_buckets: int | None = None

    @classmethod
    def fitting(cls, df: DataFrame, key: str, min_buckets: int = 1) -> PartitionLayout:
        """Create a hash layout sized for about ``spark.earshot.bucketRows`` rows per bucket."""
        rows_per_bucket = int(df.sparkSession.conf.get(BUCKET_ROWS_SETTING, "50000"))
        return cls(
            key,
            max(
                min_buckets, min(_MAX_BUCKETS, math.ceil(df.count() / rows_per_bucket))
            ),
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partition directories that the rows of ``df`` map to."""
        return {f"part={part}" for (part,) in df.select(self.part).distinct().collect()}

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for a few key-sorted files per partition, splitting skewed ones across tasks."""
        return self.writer_in_place(
            df.withColumn("part", self.part).hint("rebalance", "part")
        )

    def writer_in_place(self, partitioned_df: DataFrame) -> DataFrameWriter:
        """Like `writer`, but without a shuffle, for input already partitioned by its ``part`` column."""
        writer = partitioned_df.sortWithinPartitions("part", self.key).write
        return writer.format("parquet").partitionBy("part")

    @property
    def part(self) -> Column:
        """The column expression that computes a row's partition value."""
        if self.n_buckets is None:
            return F.coalesce(
                F.trunc(self.key, "week").cast("string"), F.lit("undated")
            )
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.n_buckets))


def partitions_in(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the partition directories that a `PartitionLayout` wrote to ``folder``."""
    return {
        name for name in filesystem.children(spark, folder) if name.startswith("part=")
    }


def read_directories(
    spark: SparkSession, directories: Iterable[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories recursively, returning an empty DataFrame if none are given."""
    if not (paths := sorted(directories)):
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    )


@dataclass(frozen=True)
class LookupTable:
    """An immutable table partitioned for lookups by key."""

    spark: SparkSession
    folder: str
    layout: PartitionLayout
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, path: str, key: str) -> LookupTable:
        """Write ``df`` as the next version at ``path``. The input is evaluated twice."""
        spark = df.sparkSession
        layout = PartitionLayout.fitting(df, key)
        return cls(
            spark, write_version(spark, path, layout.writer(df)), layout, df.schema
        )

    @classmethod
    def open(cls, spark: SparkSession, metadata: dict) -> LookupTable:
        """Open a table from the metadata returned by `record`, without listing or reading files."""
        schema = StructType.fromJson(metadata["schema"])
        return cls(
            spark, metadata["folder"], PartitionLayout(*metadata["layout"]), schema
        )

    def record(self) -> dict:
        """Return the metadata that a manifest needs to reopen the table."""
        return {
            "folder": self.folder,
            "layout": self.layout,
            "schema": self.schema.jsonValue(),
        }

    def read(self) -> DataFrame:
        """Read the full table."""
        return read_directories(self.spark, [self.folder], self.schema)

    def look_up(self, keys: DataFrame | Iterable) -> DataFrame:
        """Return the rows matching ``keys`` (values or a DataFrame), scanning only their partitions."""
        key_col = self.layout.key
        key_schema = StructType([self.schema[self.layout.key]])
        if not isinstance(keys, DataFrame):
            keys = create_small_dataframe(
                self.spark, [(key,) for key in keys if key is not None], key_schema
            )
        keys = keys.select(F.col(key_col).cast(key_schema[key_col].dataType)).dropna()
        key_rows = (
            keys.select(key_col, self.layout.part).distinct().take(_MAX_LISTED_KEYS + 1)
        )
        if len(key_rows) > _MAX_LISTED_KEYS:
            partitions = self.layout.partitions_of(keys) & partitions_in(
                self.spark, self.folder
            )
            partition_dirs = (f"{self.folder}/{partition}" for partition in partitions)
            return skew_safe_semi_join(
                read_directories(self.spark, partition_dirs, self.schema), keys
            )

        partition_dirs = {f"{self.folder}/part={part}" for _, part in key_rows}
        existing_dirs = (
            path for path in partition_dirs if filesystem.exists(self.spark, path)
        )
        df = read_directories(self.spark, existing_dirs, self.schema)
        return df.where(F.col(key_col).isin([key for key, _ in key_rows]))
