"""Parsing of raw play logs: headerless, tab-separated text with one play per line.

Spark's CSV reader is avoided because it cannot account for every input line: it interprets quotes,
skips blank lines and detects malformed records based only on the columns a query selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.text import null_if_missing
from earshot.sources.lines import read_lines
from earshot.sources.schemas import PLAY_LOG_SCHEMA

# Strings that are treated as null in a log field.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_play_lines(
    lines_df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse ``line``, adding a ``well_formed`` flag and the six play log columns.

    A line is well formed if it has exactly six fields. Missing fields are null.
    """
    field_names = StructType.fromDDL(PLAY_LOG_SCHEMA).names
    fields = F.col("_fields")
    # Use explode to split once; a plain column would be inlined and re-evaluated in every field filter.
    split_expr = F.explode(F.array(F.split("line", "\t", -1)))
    return lines_df.withColumn("_fields", split_expr).select(
        *lines_df.columns,
        (F.size(fields) == len(field_names)).alias("well_formed"),
        *[
            null_if_missing(F.get(fields, i), markers).alias(name)
            for i, name in enumerate(field_names)
        ],
    )


def select_well_formed_plays(parsed_df: DataFrame) -> DataFrame:
    """Filter to well-formed lines and select the columns of the play log schema."""
    return parsed_df.where("well_formed").select(
        *StructType.fromDDL(PLAY_LOG_SCHEMA).names
    )


def read_play_log(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read plays from log files, skipping malformed lines."""
    return select_well_formed_plays(parse_play_lines(read_lines(spark, path), markers))
