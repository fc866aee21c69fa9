"""Tests for WARC serialization, round trips and capture assembly from third-party records."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from lodgelens.llm import jobs, transactions, warc
from tests.comparing import assert_rows_equal, run_query
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_report(pages):
    first_id_by_digest = {}
    for page_id, html in sorted(set(pages)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_digest.setdefault(digest, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def record(record_type, record_id, block=b"", *extra_headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n\r\n"


def test_archive_pages_round_trip(spark, small_dir):
    expected = expected_report(run_query(small_dir, "SELECT page_id, html FROM pages"))
    assert_rows_equal(
        jobs.archive_pages(spark, small_dir).select(*REPORT_COLUMNS), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_and_skewed_payloads_produce_valid_archives(spark, tmp_path):
    # Synthetic pages, including one whose payload looks like a WARC record.
    embedded_record = record("response", "fake", b"x").decode()
    pages = [(n, f"http://a.example/{n % 2}", "<p>é\0</p>") for n in range(10, 80)]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x\r\nWARC-Type: y", embedded_record),
    ]
    pages += [
        (4, "no scheme", "WARC/" * 4_000_000),
        (5, "u", "twice"),
        (5, "u", "twice"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*pages, (None, "u", "x")], PAGES_SCHEMA), "digest"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    report_df = jobs.archive_pages(spark, str(tmp_path), str(tmp_path)).select(
        *REPORT_COLUMNS
    )
    assert_rows_equal(
        report_df, expected_report((page_id, html) for page_id, _, html in pages)
    )

    archives = [path.read_bytes() for path in tmp_path.glob("archives/*.warc.gz")]
    members = [member for archive in archives for member in iter_gzip_members(archive)]
    assert len(members) == 3 * len(pages)
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


@pytest.mark.usefixtures("as_if_large")
def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    def concurrent_to(record_id):
        return f"WARC-Concurrent-To: <{record_id}>"

    # Synthetic records; the last one is deliberately truncated.
    content_type = "Content-Type:\r\n application/http"
    gzip_records = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            b"HTTP/1.1 200 OK\r\n\r\n\xff\r\n\r\n\x00",
            content_type,
            concurrent_to("a-asked"),
        ),
        record("request", "b-asked", b"", concurrent_to("gone"), concurrent_to("b")),
        record("request", "orphan", b"", concurrent_to("gone")),
        *(
            record("metadata", f"a-note{n:02}", b"", concurrent_to("a"))
            for n in range(60)
        ),
    ]
    plain_records = [record("request", "a-asked")] * 2 + [record("revisit", "b")] * 2
    plain_records += [
        record("metadata", "b-note", b"", concurrent_to("b-asked")),
        record("resource", "c", b"12345")[:-7],
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "two.warc").write_bytes(b"stray bytes\n".join(plain_records))

    records_df = with_conflicting_columns(
        warc.read_records(spark, str(tmp_path)), "record", "capture_id", "other"
    )
    captures_df = transactions.assemble_captures(records_df).selectExpr(
        *(
            "capture_id",
            "request.record_id",
            "metadata.record_id",
            "n_requests",
            "n_metadata",
        ),
        *("response.http_head", "hex(response.payload)", "response.complete"),
    )
    assert_rows_equal(
        captures_df,
        [
            (
                "<a>",
                "<a-asked>",
                "<a-note00>",
                1,
                60,
                "HTTP/1.1 200 OK",
                "FF0D0A0D0A00",
                True,
            ),
            ("<b>", "<b-asked>", "<b-note>", 1, 1, None, "", True),
            ("<c>", None, None, 0, 0, None, "3132", False),
        ],
    )
    orphans_df = transactions.link_companion_records(records_df).filter(
        "capture_id IS NULL"
    )
    assert_rows_equal(orphans_df, [("<orphan>", "request", None)])


def test_empty_pages_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_pages(spark, str(tmp_path)).collect() == []
