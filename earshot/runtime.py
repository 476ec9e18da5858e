"""Shared storage for intermediate results and other runtime utilities common to all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.session import session_settings
from earshot.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a result is written to shared storage, its upstream shuffle files are never read again.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_dirs: dict[str, str] = {}
_scoped_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="earshot-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/earshot-{prefix}-{uuid.uuid4().hex}"


def _get_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs:
        scratch_dir = new_folder(spark, "scratch")
        filesystem.create_temp_dir(spark, scratch_dir)
        _scratch_dirs[app_id] = scratch_dir
    return _scratch_dirs[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't leak storage."""
    with filesystem.temporary_subfolder(spark, _get_scratch_dir(spark)) as temp_dir:
        token = _scoped_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_dir.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is deleted when the current scope or application ends."""
    return f"{_scoped_dir.get() or _get_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    The files are kept until the current scratch scope or the application ends. The result survives
    executor loss, has size statistics for join planning and supports column pruning. Use it for
    large results with multiple consumers.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    return session_settings(spark, SHUFFLE_CLEANUP_SETTINGS)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, records: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small local list without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
