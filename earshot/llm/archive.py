"""Content-addressed web archive that stores deduplicated payloads separately from headers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import warc
from earshot.llm.frames import broadcast_if_small, store, scoped_write_conf
from earshot.operators.skew import HotKeys, Sizing, attach, skew_safe_semi_join
from earshot.runtime import scratch_scope
from earshot.sources import filesystem
from earshot.sources.versions import write_version, list_version_dirs

PAGE_ID_FIELD = "Earshot-Page-ID"
REFERS_TO_PAGE_FIELD = "Earshot-Refers-To-Page-ID"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ADDRESS = "unhex(sha2(payload, 256))"

# An independent checksum detects collisions between payloads with the same address.
_CHECKSUM_EXPR = "xxhash64(payload)"
_COLLISION_ERROR_EXPR = (
    "raise_error('Different payloads have the address ' || hex(address))"
)


@dataclass(frozen=True)
class CrawlArchive:
    """Crawl archive backed by two Parquet tables in one directory. Supports one writer at a time.

    ``payloads`` stores each distinct payload keyed by ``address``, the SHA-256 digest of its bytes,
    so payloads are deduplicated across crawls. ``heads`` stores each record's raw header bytes and
    payload address. A crawl's headers are committed last and atomically, so an interrupted write
    exposes no records and is safe to retry. Addresses are verified: writes fail on a hash
    collision, and reads fail if a payload is missing or corrupted.
    """

    spark: SparkSession
    path: str

    def write_records(self, records: DataFrame) -> None:
        """Archive the WARC records in the ``record`` column, preserving duplicates."""
        parts = warc.split_records(records).withColumn("address", F.expr(_ADDRESS))
        self._write(parts.selectExpr("head", "address", "true AS has_payload"), parts)

    def write_pages(
        self, pages: DataFrame, captured_at: datetime | None = None
    ) -> None:
        """Archive one WARC record per row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads, the one with the lowest id becomes the response record
        and the rest become revisit records. If an earlier crawl has a response with that payload,
        all of them become revisits of it. Null ids sort last, and only one of a set of duplicate
        rows can be the response.

        ``captured_at`` defaults to the current time. A null ``html`` is treated as empty and a null
        ``url`` as ``about:blank``. Pages are never truncated, empty input creates an empty crawl,
        and extra columns are ignored.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        captures = pages.selectExpr(
            "page_id",
            "coalesce(url, 'about:blank') AS url",
            "CAST(coalesce(html, '') AS binary) AS payload",
        ).withColumn("address", F.expr(_ADDRESS))
        metadata = store(
            captures.selectExpr(
                "address",
                "octet_length(payload) AS size",
                "sha1(payload) AS sha1",
                "struct(true AS is_new, page_id IS NULL AS unnamed, bigint(page_id) AS page_id,"
                f" url, '<urn:uuid:' || uuid() || '>' AS record_id, '{date}' AS date) AS own",
            )
        )
        candidates = metadata.select("address", "own")
        if (existing_headers := self._heads()) is not None:
            candidates = candidates.union(
                _get_revisit_targets(
                    skew_safe_semi_join(existing_headers, metadata.select("address"))
                )
            )
        originals = candidates.groupBy("address").agg(F.min("own").alias("original"))
        headers = attach(metadata, originals, "address")
        headers = headers.withColumn(
            "has_payload", F.expr("own.record_id = original.record_id")
        )
        self._write(
            headers.select(
                _build_page_headers().alias("head"), "address", "has_payload"
            ),
            captures,
        )

    def read(self) -> DataFrame:
        """Return every archived ``record`` exactly as it was written, with its full ``payload``.

        A revisit record from `write_pages` contains no payload, so ``payload`` comes from the
        original response. Each payload is verified once, before the join. Hot addresses are salted
        so that no single task has to rebuild all of their records.
        """
        if (headers := self._heads()) is None:
            raise FileNotFoundError(f"No crawl has been archived at {self.path}")
        valid_payloads = (
            self._payloads().where(f"{_ADDRESS} = address").drop("checksum")
        )
        hot_keys = _find_hot_addresses(headers)
        indexed = headers.selectExpr(
            "*", "struct(_metadata.file_name, _metadata.row_index) AS place"
        )
        missing_error = (
            "raise_error('The payload ' || hex(address) || ' is missing or altered.')"
        )
        joined = hot_keys.salt(indexed, by="place").join(
            hot_keys.replicate(valid_payloads), hot_keys.columns, "left"
        )
        joined = joined.withColumn(
            "payload", F.expr(f"coalesce(payload, {missing_error})")
        )
        record = F.concat(
            "head",
            F.expr("IF(has_payload, payload, X'')"),
            F.lit(warc.BLANK_LINE.encode()),
        )
        return joined.select(record.alias("record"), "payload")

    def _heads(self) -> DataFrame | None:
        crawl_dirs = list_version_dirs(self.spark, f"{self.path}/heads")
        reader = self.spark.read.schema(
            "head binary, address binary, has_payload boolean"
        )
        return reader.parquet(*crawl_dirs) if crawl_dirs else None

    def _payloads(self) -> DataFrame:
        reader = self.spark.read.schema("address binary, checksum long, payload binary")
        return reader.parquet(f"{self.path}/payloads")

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        with scratch_scope(self.spark), scoped_write_conf(self.spark):
            if filesystem.exists(self.spark, f"{self.path}/payloads"):
                payloads = payloads.join(
                    self._known_addresses(payloads), "address", "left_anti"
                )
            checksums_match = f"min({_CHECKSUM_EXPR}) = max({_CHECKSUM_EXPR})"
            deduped = payloads.groupBy("address").agg(
                F.expr(f"min({_CHECKSUM_EXPR}) AS checksum"),
                F.expr(
                    f"IF({checksums_match}, first(payload), {_COLLISION_ERROR_EXPR}) AS payload"
                ),
            )
            deduped.write.mode("append").parquet(f"{self.path}/payloads")
            write_version(
                self.spark, f"{self.path}/heads", headers.write.format("parquet")
            )

    def _known_addresses(self, payloads: DataFrame) -> DataFrame:
        """Return the addresses in ``payloads`` that are already stored.

        Matches are verified by checksum, so stored payloads are never read or shuffled.
        """
        incoming = payloads.selectExpr(
            "address", f"{_CHECKSUM_EXPR} AS offered"
        ).distinct()
        existing = incoming.join(self._payloads(), "address").selectExpr(
            f"IF(offered = checksum, address, {_COLLISION_ERROR_EXPR}) AS address"
        )
        return broadcast_if_small(store(existing), 96)


def _find_hot_addresses(headers: DataFrame) -> HotKeys:
    """Find skewed addresses that have more records than fit in one salt bucket."""
    rows_per_salt = Sizing.of(headers.sparkSession).lane_rows
    counts = headers.groupBy("address").agg(F.count("*").alias("n_rows"))
    hot_counts = store(counts.where(f"n_rows > {rows_per_salt}"))
    return HotKeys(
        "address",
        rows_per_salt,
        headers.count(),
        None if hot_counts.isEmpty() else hot_counts,
    )


def _get_revisit_targets(headers: DataFrame) -> DataFrame:
    """Return the metadata of each archived response that a revisit record can refer to."""

    def get_field(name: str) -> Column:
        return warc.get_header_field(warc.extract_header(F.col("head")), name)

    page_id = get_field(PAGE_ID_FIELD).try_cast("long")
    record_id = get_field("WARC-Record-ID")
    metadata = F.struct(
        F.lit(False).alias("is_new"),
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        get_field("WARC-Target-URI").alias("url"),
        record_id.alias("record_id"),
        get_field("WARC-Date").alias("date"),
    )
    is_response = (
        F.col("has_payload")
        & (get_field("WARC-Type") == "response")
        & record_id.isNotNull()
    )
    return headers.where(is_response).select("address", metadata.alias("own"))


def _build_page_headers() -> Column:
    """Build the WARC and HTTP headers for a captured page."""
    is_response = F.col("has_payload")
    http_header = F.format_string(_HTTP_HEADER + warc.BLANK_LINE, "size")
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        REFERS_TO_PAGE_FIELD: F.col("original.page_id"),
    }
    fields = {
        "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": F.col("own.record_id"),
        "WARC-Date": F.col("own.date"),
        "WARC-Target-URI": F.col("own.url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), warc.base32_digest(F.col("sha1"))
        ),
        PAGE_ID_FIELD: F.col("own.page_id"),
        **{name: F.when(~is_response, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_response, F.col("size")).otherwise(0),
    }
    return F.concat(warc.build_header(fields), http_header).cast("binary")
