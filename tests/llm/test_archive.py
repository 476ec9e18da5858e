"""Tests that records round-trip byte for byte through the archive and WARC files."""

import base64
import hashlib
from datetime import UTC, datetime

import pytest

from earshot.llm.archive import CrawlArchive
from earshot.llm.warc import read_warc_files, write_warc_files
from earshot.session import session_settings
from earshot.sources.versions import publish, read_published
from tests.llm.support import create_test_df
from tests.support.failures import stop_at
from tests.support.frames import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, content_type=b"application/http; msgtype=response"):
    header_template = (
        b"WARC/1.0\r\ncontent-type:  %s\r\nX-Odd: \xff\r\nContent-Length: %d\r\n\r\n"
    )
    return header_template % (content_type, len(block)) + block + b"\r\n\r\n"


def parse_record(data):
    header, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].split(b"\r\n\r\n", 1)[1]


def test_records_round_trip_through_warc_files_and_archive(
    spark, either_plan, tmp_path
):
    # Synthetic records with a binary body that itself contains a WARC record.
    body = bytes(range(256)) + record(b"inner")
    records = [
        record(b"HTTP/1.1 200 OK\r\nDate: 1\r\n\r\n" + body),
        record(b"HTTP/1.1 200 OK\r\nCookie: " + b"x" * 5000 + b"\r\n\r\n" + body),
        record(body, b"image/png"),
        record(body, b"image/png"),
        record(b"no header here"),
        record(b"", b"text/plain"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    archive = CrawlArchive(spark, f"{tmp_path}/archive")
    archive.write_records(read_warc_files(spark, f"{tmp_path}/crawl.warc"))
    stored_payloads = rows(spark.read.parquet(f"{archive.path}/payloads"), "payload")
    assert stored_payloads == [(b"",), (body,), (b"no header here",)]

    write_warc_files(archive.read(), f"{tmp_path}/export")
    assert rows(read_warc_files(spark, f"{tmp_path}/export")) == [
        (data,) for data in sorted(records)
    ]


def test_writes_pages_as_response_and_revisit_records(spark, at_scale, tmp_path):
    long_html = "<p>é</p>\r\n\r\n" * 300_000
    pages = [
        (None, "n", "same"),
        (7, "http://b/\r\nX: y", "same"),
        (3, "http://ä/", "same"),
    ]
    pages += [(4, None, None), (5, "e", ""), (6, "l", long_html), (6, "l", long_html)]
    archive = CrawlArchive(spark, str(tmp_path))
    archive.write_pages(
        create_test_df(spark, pages, PAGES_SCHEMA), datetime(2024, 5, 6, tzinfo=UTC)
    )
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3

    records_by_id = {}
    for data, payload in archive.read().collect():
        fields, body = parse_record(data)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert fields["WARC-Date"] == "2024-05-06T00:00:00Z"
        assert body == (payload if fields["WARC-Type"] == "response" else b"")
        records_by_id[fields["WARC-Record-ID"]] = fields, payload.decode()

    def summarize_record(fields, html):
        original = records_by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ][0]
        return (
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            original["Earshot-Page-ID"],
            html,
        )

    assert sorted(summarize_record(*entry) for entry in records_by_id.values()) == [
        ("about:blank", "response", "4", ""),
        ("e", "revisit", "4", ""),
        ("http://b/%0D%0AX: y", "revisit", "3", "same"),
        ("http://ä/", "response", "3", "same"),
        ("l", "response", "6", long_html),
        ("l", "revisit", "6", long_html),
        ("n", "revisit", "3", "same"),
    ]


def test_deduplicates_across_crawls_and_recovers_from_interrupted_write(
    spark, either_plan, tmp_path
):
    archive = CrawlArchive(spark, str(tmp_path))
    may, june = (datetime(2024, month, 1, tzinfo=UTC) for month in (5, 6))
    archive.write_pages(
        create_test_df(spark, [(8, "a", "same"), (9, "b", "same")], PAGES_SCHEMA), may
    )
    second_crawl = create_test_df(
        spark, [(1, "c", "same"), (2, "d", "new"), (3, "e", "new")], PAGES_SCHEMA
    )
    with stop_at("heads", 1):
        archive.write_pages(second_crawl, june)
    assert archive.read().count() == 2

    archive.write_pages(second_crawl, june)
    assert rows(spark.read.parquet(f"{tmp_path}/payloads"), "payload") == [
        (b"new",),
        (b"same",),
    ]
    records = [parse_record(data) for data, _ in archive.read().collect()]
    by_url = {fields["WARC-Target-URI"]: fields for fields, _ in records}
    assert sorted(body for _, body in records) == [b"", b"", b"", b"new", b"same"]
    for url, original_url in {"b": "a", "c": "a", "e": "d"}.items():
        assert by_url[url]["WARC-Refers-To"] == by_url[original_url]["WARC-Record-ID"]
        assert by_url[url]["WARC-Refers-To-Date"] == by_url[original_url]["WARC-Date"]
        assert by_url[url]["WARC-Refers-To-Target-URI"] == original_url
    assert (
        by_url["c"]["WARC-Date"] == "2024-06-01T00:00:00Z" != by_url["a"]["WARC-Date"]
    )


def test_read_spreads_skewed_payload_across_partitions(spark, at_scale, tmp_path):
    archive = CrawlArchive(spark, str(tmp_path))
    pages = [(n, "u", "same" if n % 3 else f"page {n}") for n in range(3000)]
    archive.write_pages(create_test_df(spark, pages, PAGES_SCHEMA))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(
            archive.read().selectExpr(
                "string(payload) html", "spark_partition_id() task"
            )
        )
    assert [html for html, _ in actual] == sorted(html for _, _, html in pages)
    partition_ids = [partition_id for html, partition_id in actual if html == "same"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize(
    "damage", ["X'00' AS payload, address", "payload, X'00' AS address"]
)
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    CrawlArchive(spark, f"{tmp_path}/good").write_pages(
        create_test_df(spark, [(1, "u", "text")], PAGES_SCHEMA)
    )
    publish(read_published(spark, f"{tmp_path}/good/heads"), f"{tmp_path}/bad/heads")
    # Inject synthetic corruption.
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads").selectExpr(
        *damage.split(", ")
    )
    payloads.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or altered"):
        CrawlArchive(spark, f"{tmp_path}/bad").read().collect()


def test_write_fails_on_content_address_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.llm.archive._ADDRESS", "substring(payload, 1, 1)")
    pages = create_test_df(spark, [(1, "", "a"), (2, "", "ab")], PAGES_SCHEMA)
    with pytest.raises(Exception, match="Different payloads"):
        CrawlArchive(spark, str(tmp_path)).write_pages(pages)

    archive = CrawlArchive(spark, f"{tmp_path}/two crawls")
    archive.write_pages(pages.where("page_id = 1"))
    with pytest.raises(Exception, match="Different payloads"):
        archive.write_pages(pages.where("page_id = 2"))


def test_read_fails_on_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"some text", b"text/plain")[:-7])
    with pytest.raises(Exception, match="not as long as its header says"):
        read_warc_files(spark, str(tmp_path)).collect()
