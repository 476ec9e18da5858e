"""Column expressions, a reader and a writer for the WARC 1.1 record format (ISO 28500).

A record is a binary value made up of a *head*, the payload and two CRLFs. The head is the WARC
header, followed by the HTTP header if the record contains an HTTP message.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK_LINE = "\r\n\r\n"

# The alphabet of Spark's base-32 conversion, and the standard RFC 4648 Base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Nearly all headers fit in this many bytes; searching them first avoids decoding the payload.
_TYPICAL_HEADER_BYTES = 1024
_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)


def base32_digest(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the uppercase Base32 used in WARC headers."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*(F.lpad(group, 8, "0") for group in groups)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def build_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header from the non-null fields, percent-encoding CR and LF in values."""

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
        return F.concat(
            F.lit(f"{name}: "), F.replace(escaped, F.lit("\n"), F.lit("%0A"))
        )

    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *(format_field(*item) for item in fields.items())
    )
    return F.concat(lines, F.lit(BLANK_LINE))


def extract_header(data: Column) -> Column:
    """Return the bytes up to and including the first blank line, or empty bytes if it is absent."""

    def find_blank_line(chunk: Column) -> Column:
        return F.nullif(F.instr(F.decode(chunk, "ISO-8859-1"), BLANK_LINE), F.lit(0))

    position = F.coalesce(
        find_blank_line(F.substring(data, 1, _TYPICAL_HEADER_BYTES)),
        find_blank_line(data),
    )
    return F.substring(data, 1, F.coalesce(position + len(BLANK_LINE) - 1, F.lit(0)))


def get_header_field(warc_header: Column, name: str) -> Column:
    """Return a field's value from a binary WARC header, or null if it is absent or empty."""
    text = F.make_valid_utf8(warc_header.cast("string"))
    return F.nullif(
        F.regexp_extract(text, rf"\r\n(?i){name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``head`` and ``payload`` columns.

    Null records are skipped. A record that does not end with a blank line fails the job, since it
    could not be reassembled.
    """
    record = F.col("record")
    byte_length = F.octet_length
    is_terminated = F.endswith(record, F.lit(BLANK_LINE.encode()))
    content = F.when(
        is_terminated, F.substring(record, 1, byte_length(record) - len(BLANK_LINE))
    ).otherwise(F.raise_error("A WARC record does not end with a blank line."))
    rows = records.where(record.isNotNull()).select(content.alias("content"))
    rows = rows.withColumn("warc", extract_header(F.col("content")))
    rows = rows.withColumn(
        "block", F.expr("substring(content, octet_length(warc) + 1)")
    )
    is_http = F.lower(get_header_field(F.col("warc"), "Content-Type")).startswith(
        "application/http"
    )
    http_header = F.when(is_http, extract_header(F.col("block"))).otherwise(F.lit(b""))
    return rows.withColumn("http", http_header).selectExpr(
        "concat(warc, http) AS head",
        "substring(block, octet_length(http) + 1) AS payload",
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write each ``record`` byte for byte to gzipped WARC files in the new directory ``path``."""
    strip_terminator_expr = (
        f"substring(record, 1, octet_length(record) - {len(BLANK_LINE)})"
    )
    lines = records.where("record IS NOT NULL").selectExpr(
        f"CAST({strip_terminator_expr} AS string)"
    )
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into a ``record`` column.

    A malformed file fails the job. Each task holds one raw file in memory at a time and
    decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                buffer, n_bytes = [], 0
                for record in _iter_records(file_path.as_py(), content.as_py()):
                    buffer.append(record)
                    n_bytes += len(record)
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, n_bytes = [], 0
                yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "record binary")


def _iter_records(path: str, content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    terminator = BLANK_LINE.encode()
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not first_line.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} holds something other than a WARC record.")
        body = stream.read(int(length_match[1]) + len(terminator))
        if body[int(length_match[1]) :] != terminator:
            raise ValueError(
                f"{path} holds a record that is not as long as its header says."
            )
        yield warc_header + body
