"""Tests for WARC round trips and assembling captures across files. All data is synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from foldcast.core.tables import create_local_table
from foldcast.llm.warc import assemble_captures, find_archives, read_warc, write_warc
from tests.helpers import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# A payload that mimics a WARC record boundary.
PAYLOAD_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n".ljust(
    99, "."
)


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    pages = [
        (3, "http://a.test/x?q=1#top", PAYLOAD_WITH_WARC_HEADER),
        (2, "http://b.test/line\r\nbreak", PAYLOAD_WITH_WARC_HEADER),
        (None, "http://c.test", PAYLOAD_WITH_WARC_HEADER),
        (4, None, None),
        (5, "", ""),
        *[(6, "no scheme", "x" * 99)] * 2,
        (7, "http://é.test/", "x" * 99),
        (8, "http://a.test/long", "<p>🔥</p>" * 500_000),
    ]
    pages_df = create_local_table(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "0 AS id", "1 AS payload"
    )
    capture_time = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
    archives = write_warc(
        pages_df, str(tmp_path / "with space"), capture_time, archive_bytes=1000
    )
    captures = assemble_captures(read_warc(archives)).collect()
    by_page = {
        capture.metadata[0].headers.get("page-id"): capture for capture in captures
    }

    assert len(captures) == len(by_page) == len(set(pages))
    assert all(
        len(capture.requests) == len(capture.metadata) == 1 for capture in captures
    )
    assert {capture.response.date for capture in captures} == {"2024-05-06T12:00:00Z"}
    revisit = by_page.pop("3")
    assert revisit.requests[0].start_line == "GET /x?q=1 HTTP/1.1"
    assert (revisit.response.record_type, revisit.response.payload) == ("revisit", None)
    assert revisit.response.refers_to == by_page["2"].capture_id
    assert by_page["2"].response.target_uri == "http://b.test/line%0D%0Abreak"
    for page_id, _, html in pages[1:]:
        response = by_page[page_id and str(page_id)].response
        payload = (html or "").encode()
        assert (response.record_type, response.payload) == ("response", payload)
        assert response.payload_digest == hashlib.sha256(payload).hexdigest()

    archive_dir = tmp_path / "with space" / "archives"
    for archive in archive_dir.iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    records_df = read_warc(find_archives(spark, str(archive_dir)), keep_payloads=False)
    assert records_df.select("record_id").distinct().count() == 3 * len(captures)


def test_empty_input_produces_no_captures(spark, tmp_path):
    archives = write_warc(create_local_table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert assemble_captures(read_warc(archives)).isEmpty()


def record(record_type, record_id, *concurrent_to):
    links = "".join(
        f"warc-concurrent-to:\r\n <urn:{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{links}"
    return f"{header}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()


def test_captures_are_joined_across_files_in_both_directions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("foldcast.llm.warc.MAX_NESTED_RECORDS", 10)
    first_records = [
        record("warcinfo", "info"),
        record("request", "ask-a", "a"),
        record("response", "b", "ask-b"),
        record("metadata", "about-both", "b", "a"),
        record("request", "unanswered", "lost"),
        record("resource", "crowded"),
    ]
    second_records = [
        record("response", "a"),
        record("response", "a"),
        record("request", "ask-a", "a"),
        record("request", "ask-b"),
        record("metadata", "about-ask-b", "ask-b"),
        record("revisit", "alone"),
        *(record("metadata", f"note-{i}", "crowded") for i in range(100)),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    captures = assemble_captures(read_warc(find_archives(spark, str(tmp_path))))
    id_exprs = (
        f"{name}.record_id AS {name}" for name in ("response", "requests", "metadata")
    )
    assert_rows(
        captures.where("capture_id != 'urn:crowded'").selectExpr(*id_exprs),
        [
            ("urn:a", ["urn:ask-a"], ["urn:about-both"]),
            ("urn:b", ["urn:ask-b"], ["urn:about-ask-b"]),
            ("urn:alone", [], []),
            (None, ["urn:unanswered"], []),
        ],
    )
    aggs = "sum(size(metadata))", "max(size(metadata)) <= 20", "count(response)"
    assert_rows(
        captures.where("capture_id = 'urn:crowded'").selectExpr(*aggs), [(100, True, 1)]
    )


@pytest.mark.parametrize(
    "content", [record("response", "a")[:-5], b"<html>"], ids=["cut", "html"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="cannot read .*bad.warc"):
        read_warc(find_archives(spark, str(tmp_path)))
