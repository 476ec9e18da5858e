"""Token counting with a persistent cache keyed by content hash and tokenizer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.frames import broadcast_if_small, store, sanitize_text
from earshot.llm.tokenizer import ENCODE_BATCH_BYTES, TokenizerFile
from earshot.llm.words import split_batches
from earshot.operators.skew import attach
from earshot.runtime import create_small_dataframe
from earshot.sources import filesystem

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` (cache hit) flag for each row.

    The cache is a Parquet table mapping SHA-256 content digests to token counts, partitioned by
    tokenizer digest. Only distinct cache misses are tokenized, and their counts are appended to the
    cache. Concurrent or repeated runs may append duplicate entries, which is harmless.

    Before hashing and counting, text is sanitized to valid UTF-8 (null becomes the empty string)
    and passed through ``normalize``. Every input row yields an output row, even if its id is null
    or duplicated, and empty input yields empty output. Text is never truncated. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    partition_path = f"{cache_path}/tokenizer={tokenizer.digest}"
    contents = documents.select(
        "doc_id", sanitize_text(normalize(sanitize_text())).alias("text")
    )
    contents = contents.withColumn("digest", F.expr("unhex(sha2(text, 256))"))

    doc_digests = store(
        contents.selectExpr("doc_id", "bigint(octet_length(text)) AS n_bytes", "digest")
    )
    cache_misses = (
        doc_digests.select("digest")
        .distinct()
        .join(_read_cache(spark, partition_path), "digest", "left_anti")
    )
    cache_misses = store(cache_misses)
    if not cache_misses.isEmpty():
        # Partial aggregation deduplicates before the shuffle, so a common text is not a hot key.
        distinct_texts = contents.groupBy("digest").agg(F.first("text").alias("text"))
        uncached_texts = distinct_texts.join(
            broadcast_if_small(cache_misses, 512), "digest", "left_semi"
        )
        store(_compute_token_counts(uncached_texts, tokenizer)).write.mode(
            "append"
        ).parquet(partition_path)

    counts = (
        _read_cache(spark, partition_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = counts.join(
        cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
    )
    return attach(doc_digests, counts, "digest").selectExpr(
        "doc_id", "n_bytes", "n_tokens", "missed IS NULL AS cached"
    )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(path)


def _compute_token_counts(contents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            n_tokens = encode(batch["text"]).lengths
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return contents.mapInArrow(count_partition, _CACHE_SCHEMA)
