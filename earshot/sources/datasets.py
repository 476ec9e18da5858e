"""Read the service's tables from a data directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
