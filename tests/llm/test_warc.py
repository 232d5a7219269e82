"""Tests for byte-exact WARC round trips and payload deduplication. All pages are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from gleanery.llm import queries, warc
from gleanery.sources.store import TableStore
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "head binary, body binary"


def make_warc_record(record_type, block, extra_headers=b""):
    return b"WARC/1.0\r\nwarc-type:  %b\r\n%bcontent-length: %d\r\n\r\n%b" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


def test_archived_page_metadata_matches_input(spark, tmp_path, either_size):
    header_injection = "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1>\r\n\r\n"
    htmls = (
        ["é" * 50] * 30 + ["x" * 99] * 2 + [None, header_injection, *EDGE_CASE_TEXTS]
    )
    urls = ["https://a.example/", None, "https://a.example/a b\r\nWARC-Type: revisit"]
    rows = [
        (page_id - 5, urls[page_id % 3], html) for page_id, html in enumerate(htmls)
    ]
    rows += [rows[1], (None, None, htmls[0])]
    with_conflicting_columns(table(spark, rows[::-1], PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def build_expected_row(page_id, payload):
        refers_to = (
            -5 if payload == htmls[0].encode() and page_id not in (-5, None) else None
        )
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    for _ in range(2):
        archived_df = queries.archived_pages(
            spark, str(tmp_path), f"{tmp_path}/archive"
        )
        assert_same_rows(
            archived_df,
            [
                build_expected_row(page_id, (html or "").encode())
                for page_id, _, html in rows
            ],
        )
    payloads_df = TableStore(spark, f"{tmp_path}/archive").read(warc.PAYLOADS)
    assert payloads_df.count() == len({html or "" for html in htmls})


def test_exported_records_match_declared_content_length(spark, tmp_path):
    html, archive = "é" * 60, TableStore(spark)
    pages_df = table(
        spark,
        [(1, "https://a.example/", html), (2, None, html), (3, None, None)],
        PAGES_SCHEMA,
    )
    warc.archive_pages(pages_df, archive, "first", queries.CAPTURE_TIME)
    warc.write_warc_files(warc.restore_records(archive), f"{tmp_path}/export")
    columns = [
        warc.parse_page_id(warc.header_field("WARC-Record-ID")),
        warc.header_field("WARC-Type"),
        "body",
    ]
    exported_df = warc.read_warc_files(spark, f"{tmp_path}/export").select(*columns)
    assert_same_rows(
        exported_df,
        [(1, "response", html.encode()), (2, "revisit", b""), (3, "response", b"")],
    )


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    content_type_header = b"Content-Type: application/http\r\n"
    first_records = [
        make_warc_record(b"warcinfo", b""),
        make_warc_record(
            b"response", b"HTTP/1.0 200\r\nAge: 1\r\n\r\n" + image, content_type_header
        ),
    ]
    duplicate_payload_record = make_warc_record(
        b"response", b"HTTP/1.0 200\r\nAge: \xff\r\n\r\n" + image, content_type_header
    )
    second_records = [
        duplicate_payload_record,
        make_warc_record(b"resource", first_records[1]),
    ]
    (tmp_path / "first.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in first_records)
    )
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in second_records)
    )
    archive = TableStore(spark)
    for file_name in ("first.warc", "second.warc.gz"):
        warc.add_to_archive(
            warc.read_warc_files(spark, f"{tmp_path}/{file_name}"), archive, file_name
        )
    assert_same_rows(
        archive.read(warc.PAYLOADS).select("payload"),
        [(b"",), (image,), (first_records[1],)],
    )

    warc.write_warc_files(warc.restore_records(archive), f"{tmp_path}/export")
    exported_rows = collect_rows(warc.read_warc_files(spark, f"{tmp_path}/export"))
    assert sorted(head + body for head, body in exported_rows) == sorted(
        first_records + second_records
    )


def test_restore_raises_on_corrupted_or_missing_payload(spark):
    archive = TableStore(spark)
    warc.add_to_archive(
        table(spark, [(b"head", b"body")], RECORDS_SCHEMA), archive, "first"
    )
    payloads_df = archive.read(warc.PAYLOADS)
    for batch_id, corrupted_df in {
        "altered": payloads_df.withColumn("payload", lit(b"bodY")),
        "lost": payloads_df.limit(0),
    }.items():
        with archive.commit(batch_id) as commit:
            commit.replace(warc.PAYLOADS, corrupted_df)
        with pytest.raises(PySparkException, match="lost or altered"):
            warc.restore_records(archive).collect()


def test_empty_input_returns_no_rows(spark):
    archive = TableStore(spark)
    warc.archive_pages(
        table(spark, [], PAGES_SCHEMA), archive, "empty", queries.CAPTURE_TIME
    )
    assert warc.restore_records(archive).isEmpty()
