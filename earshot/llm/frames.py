"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import RaggedArray
from earshot.llm.words import split_batches, iter_text_slices
from earshot.operators.skew import Sizing
from earshot.runtime import SHUFFLE_CLEANUP_SETTINGS, materialize, scratch_scope
from earshot.session import session_settings

# Rows contain whole documents, so Spark's default batch sizes can use hundreds of megabytes.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def set_small_batch_defaults(spark: SparkSession) -> None:
    """Set batch sizes suitable for documents, unless the session already configures them.

    Use this when an operator returns a lazy result that its caller evaluates later.
    """
    for name, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def scoped_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes use small batches and clean up shuffle files."""
    return session_settings(spark, _SMALL_BATCH_CONF | SHUFFLE_CLEANUP_SETTINGS)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, so they survive executor loss, and read them back."""
    with scoped_write_conf(rows.sparkSession):
        return materialize(rows)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(store, operator(rows, *args, **kwargs))

    return wrapper


def broadcast_if_small(df: DataFrame, row_bytes: int | Column = 32) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; otherwise joins shuffle it."""
    n_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    can_broadcast = Sizing.of(df.sparkSession).can_broadcast(n_bytes, 1)
    return F.broadcast(df) if can_broadcast else df


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the rows whose id is in ``ids``, or drop them if ``how`` is ``left_anti``.

    ``ids`` must be a materialized, single-column DataFrame.
    """
    (id_column,) = ids.columns
    lookup = broadcast_if_small(ids.toDF("id"))
    return rows.join(lookup, rows[id_column] == lookup["id"], how)


def deduplicate_by_id(rows: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep one row per id, with the greatest ``order_column``. Rows with a null id are all kept.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    counts = rows.select(id_column).dropna().groupBy(id_column).count()
    duplicate_ids = store(counts.where("count > 1").select(id_column))
    if duplicate_ids.isEmpty():
        return rows
    max_row = F.max_by(F.struct("*"), F.struct(order_column)).alias("row")
    deduplicated = (
        filter_by_ids(rows, duplicate_ids)
        .groupBy(id_column)
        .agg(max_row)
        .select("row.*")
    )
    return filter_by_ids(rows, duplicate_ids, "left_anti").union(store(deduplicated))


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Sanitize ``text`` and map each small batch of rows to the columns returned by ``func``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in split_batches(batches))

    return rows.withColumn("text", sanitize_text()).mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame, expand: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``expand`` over each row's values, passing numeric lists as NumPy arrays."""
    arrow_schema = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def iter_values(column: pa.Array) -> Iterable:
        if pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        ):
            lists = RaggedArray.from_arrow(column)
            return (lists[index] for index in range(len(lists)))
        return column.to_pylist()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                record
                for row in zip(*map(iter_values, batch.columns))
                for record in expand(*row)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, arrow_schema))

    return rows.mapInArrow(apply, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF, in small batches."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])

    return apply(sanitize_text(text))
