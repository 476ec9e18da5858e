"""Line-based text file I/O. Lines end in LF or CRLF; a lone CR is not a line terminator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.numbering import number_runs

_LINE_EXPR = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path, lineSep="\n").selectExpr(_LINE_EXPR)


def append_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Append the ``line`` column as new text files, using CRLF to preserve a line's trailing CR."""
    lines_df.select("line").write.mode("append").text(output_dir, lineSep="\r\n")


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of the lines of files arriving in ``input_dir``."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir, lineSep="\n").selectExpr(_LINE_EXPR)


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read lines and assign a global ``line_no``, ordering the files by name.

    Large files are still read in parallel splits. The result is materialized, so it is cheap to
    reuse. ``parse_fn`` runs first and may replace ``line`` with other columns, but must not drop rows.
    """
    split_cols = ["_file", "_offset"]
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        _LINE_EXPR,
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
    )
    # Zero-pad numbers in file names for a natural sort order, so part 10 sorts after part 9.
    padded_path = F.regexp_replace("_file", "[0-9]+", "0" * 20 + "$0")
    sort_cols = [
        F.regexp_replace(padded_path, "0*([0-9]{20,})", "$1"),
        *map(F.col, split_cols),
    ]
    numbered_df = number_runs(parse_fn(lines_df), split_cols, "line_no", sort_cols)
    return numbered_df.select(
        "line_no", *numbered_df.drop("line_no", *split_cols).columns
    )
