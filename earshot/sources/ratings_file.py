"""I/O for the ratings file, the six-field CSV that the preparation job writes and recommenders read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earshot.functions.csv import is_valid_record
from earshot.functions.text import parse_integer
from earshot.operators.ratings import is_valid_rating
from earshot.sources.lines import read_numbered_lines
from earshot.sources.schemas import RATINGS_SCHEMA
from earshot.sources.versions import write_version, get_latest_version_dir

# The CSV header. The first column is the unnamed row index.
HEADER = ",song,Count,user_id,track_id,Rating"

# Spark's defaults would trim labels, escape quotes with backslashes and write empty strings as "".
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line``, adding the six typed ratings columns and a ``valid`` flag.

    A line is valid if it is a six-field CSV record whose user, track and rating are integers,
    which also excludes the header. Lines are parsed independently, so an unclosed quote cannot
    corrupt the next record.
    """
    schema = StructType.fromDDL(RATINGS_SCHEMA)
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    line = F.col("line")
    record = F.when(
        is_valid_record(line, len(schema)),
        F.from_csv(line, string_schema, _CSV_OPTIONS),
    )
    return (
        lines_df.withColumn("_record", record)
        .select(*lines_df.columns, *[_cast_field(field) for field in schema])
        .withColumn("valid", is_valid_rating())
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(f"_record.{field.name}")
    if isinstance(field.dataType, StringType):
        return F.nullif(raw_value, F.lit("")).alias(field.name)
    return parse_integer(raw_value, field.dataType).alias(field.name)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rows of a ratings file, each with its source ``line_no``.

    ``path`` points to plain files or to a `write_ratings` output, whose latest version is read.
    """
    input_path = get_latest_version_dir(spark, path)
    parsed_df = read_numbered_lines(
        spark, input_path, lambda df: parse_rating_lines(df).drop("line")
    )
    return parsed_df.where("valid").drop("valid")


def write_ratings(ratings_df: DataFrame, path: str) -> str:
    """Write a new version of the ratings file at ``path`` and return its directory.

    Each part file starts with the header, and the row order of ``ratings_df`` is preserved.
    """
    output_df = ratings_df.select(*StructType.fromDDL(RATINGS_SCHEMA).names).toDF(
        *HEADER.split(",")
    )
    writer = output_df.write.format("csv").options(
        header="true", encoding="UTF-8", **_CSV_OPTIONS
    )
    return write_version(ratings_df.sparkSession, path, writer)


def read_exported_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read every row written by `write_ratings`, including incomplete rows and multi-line labels.

    Use only for trusted files: a malformed record fails the read.
    """
    schema = StructType.fromDDL(RATINGS_SCHEMA)
    csv_fields = [
        StructField(name, f.dataType) for name, f in zip(HEADER.split(","), schema)
    ]
    reader = spark.read.schema(StructType(csv_fields))
    reader = reader.options(
        header="true", multiLine="true", mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(get_latest_version_dir(spark, path)).toDF(*schema.names)


def to_csv_lines(ratings_df: DataFrame) -> DataFrame:
    """Serialize each row to a CSV ``line`` in the ratings file format, keeping its ``row_id``."""
    record = F.struct(*StructType.fromDDL(RATINGS_SCHEMA).names)
    return ratings_df.select("row_id", F.to_csv(record, _CSV_OPTIONS).alias("line"))
