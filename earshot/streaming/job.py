"""Base class for streaming jobs, covering query startup, checkpoint recovery and batch numbering."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.runtime import scratch_scope


class StreamJob(ABC):
    """Applies each micro-batch of a stream to tables under ``output``, exactly once.

    The checkpoint is stored alongside the tables. After a restart, Spark replays the unfinished
    batch with the same batch ID, and any table that already committed it skips the write.

    Arbitrarily late rows must be processed, which rules out watermarks. Jobs therefore keep their
    state in tables instead of Spark's state store, and each batch reads only affected partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the stream before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, step: int) -> None:
        """Process one micro-batch. Steps start at 1; step 0 is reserved for a table's initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        return (
            self.transform(stream_df)
            .writeStream.option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._on_batch)
            .start()
        )

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then return `result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Stage each batch of archived rows in ``<output>/inbox`` and process it as a stream."""
        inbox_dir = f"{self.output}/inbox"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(inbox_dir)
            self.start(
                self.spark.readStream.schema(batch_df.schema).parquet(inbox_dir)
            ).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id + 1)
