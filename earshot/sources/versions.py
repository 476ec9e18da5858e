"""Atomic, versioned outputs on a plain file system.

An output is a directory of numbered versions. Each write attempt goes to its own subdirectory and
becomes visible only once it has a success marker. Readers therefore never see a partial write,
a failed attempt can simply be retried, and existing data is never modified or deleted.
Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from earshot.sources import filesystem

_RECORD_FILE = "record.json"
_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new full snapshot of the table at ``path`` and read it back."""
    spark = rows.sparkSession
    version_dir = write_version(spark, path, rows.write.format("parquet"))
    return spark.read.schema(rows.schema).parquet(version_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at ``path``."""
    return spark.read.parquet(get_latest_version_dir(spark, path))


def publish_record(
    spark: SparkSession, path: str, record: Mapping[str, object]
) -> None:
    """Publish a small record, such as a job report or model settings, as one line of JSON."""
    write_version(spark, path, json.dumps(record))


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Return the latest record published at ``path``, or None if there is none."""
    _, version_dir = _get_latest_version(spark, path)
    return (
        json.loads(filesystem.read_text(spark, f"{version_dir}/{_RECORD_FILE}"))
        if version_dir
        else None
    )


def write_version(
    spark: SparkSession,
    path: str,
    content: DataFrameWriter | str,
    number: int | None = None,
) -> str:
    """Write a DataFrame or short string as version ``number`` (default: next); return its directory."""
    number = _get_latest_version(spark, path)[0] + 1 if number is None else number
    version_dir = f"{path.rstrip('/')}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    if isinstance(content, str):
        filesystem.write_text(spark, f"{version_dir}/{_RECORD_FILE}", content)
    else:
        content.save(version_dir)
    _mark_complete(spark, version_dir)
    return version_dir


def get_latest_version_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version, or ``path`` itself if it has no versions."""
    return _get_latest_version(spark, path)[1] or path


def list_version_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of all complete versions, latest first."""
    return [version_dir for _, version_dir in iter_complete_versions(spark, path)]


def _mark_complete(spark: SparkSession, folder: str) -> None:
    if not filesystem.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        filesystem.write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def _get_latest_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    return next(iter_complete_versions(spark, path), (-1, None))


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[tuple[int, str]]:
    """Yield the number and directory of each complete version, latest first."""
    for name in reversed(filesystem.children(spark, path)):
        match = _VERSION_NAME_PATTERN.fullmatch(name)
        version_dir = f"{path.rstrip('/')}/{name}"
        if match and filesystem.exists(spark, f"{version_dir}/{_SUCCESS_MARKER}"):
            yield int(match[1]), version_dir
