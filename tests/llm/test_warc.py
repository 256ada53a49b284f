"""Test WARC round trips and capture assembly from hand-written records. All pages and URLs are synthetic."""

import gzip
import hashlib
from base64 import b32encode

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossbook.llm import warc
from lossbook.llm.queries import archived_pages
from tests.llm.corpus import collect_by_id, add_edge_cases, read_sample_column
from tests.support import collect_sorted_rows

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
RESULT_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")


def pages(html: dict, urls: dict | None = None) -> pa.Table:
    page_urls = [(urls or {}).get(key, f"http://example.org/{key}") for key in html]
    return pa.table([list(html), page_urls, list(html.values())], PAGES)


def expected_records(html: dict) -> dict:
    payloads = {key: (text or "").encode() for key, text in html.items()}
    canonical_ids = {payload: key for key, payload in sorted(payloads.items())}
    return {
        key: (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[payload] == key
            else ("revisit", canonical_ids[payload])
        )
        for key, payload in payloads.items()
    }


def record(
    record_type: str, record_id: str, block: bytes = b"", *headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_sample_pages_round_trip(spark, sample_dir):
    expected = expected_records(read_sample_column(sample_dir, "pages", "html"))
    assert collect_by_id(archived_pages(spark, sample_dir), *RESULT_COLUMNS) == expected


def test_edge_case_pages_and_many_duplicates(sharded_spark, tmp_path):
    html = {
        -1: None,
        0: "",
        1: "é日本\0",
        2: "x" * 5_000_000,
        3: "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    }
    html |= dict.fromkeys(range(10, 200), "<p>same</p>")
    urls = {
        0: None,
        1: "http://example.org/é b\r\nWARC-Type: forged",
        2: "",
        3: "no scheme",
    }
    add_edge_cases(sharded_spark.createDataFrame(pages(html, urls))).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = collect_by_id(
        archived_pages(sharded_spark, str(tmp_path)),
        *RESULT_COLUMNS,
        "target_uri",
        "request_line",
    )
    assert {key: row[:4] for key, row in actual.items()} == expected_records(html)
    assert actual[0][4] == "about:blank"
    assert actual[1][5] == "GET /%C3%A9%20b%0D%0AWARC-Type:%20forged HTTP/1.1"


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive_dir = tmp_path / "new archives"
    html = {1: "ab", 2: "ab", 3: "é\r\n\r\nb", 4: "é\r\n\r\nb"}
    warc.write_archives(
        spark.createDataFrame(pages(html)), str(archive_dir), min_revisit_bytes=3
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(archive_dir)))
    actual = captures.select(
        warc.extract_page_id("metadata").alias("page"),
        "response.record_type",
        "response.payload",
    )
    small_responses = [(1, "response", b"ab"), (2, "response", b"ab")]
    assert collect_sorted_rows(actual) == [
        *small_responses,
        (3, "revisit", b""),
        (4, "response", html[4].encode()),
    ]
    for file in archive_dir.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame(pages(html)), str(archive_dir))


def test_records_are_joined_in_either_direction_across_files(spark, tmp_path):
    http_header = "Content-Type: application/http"
    fields_header = "Content-Type: application/warc-fields"
    first_records = [
        record(
            "metadata",
            "m2",
            b"via: a\r\n b\r\nvia: c\r\n",
            fields_header,
            "WARC-Concurrent-To: <a>",
        ),
        record(
            "response",
            "a",
            b"HTTP/1.1 404 Gone\r\nServer: x\r\n\r\nbody",
            http_header,
            "WARC-Concurrent-To: <q1>",
        ),
        record(
            "request",
            "lost",
            b"GET /lost HTTP/1.1\r\n\r\n",
            http_header,
            "WARC-Concurrent-To: <absent>",
        ),
        record("resource", "alone", b"plain"),
    ]
    second_records = [
        record("request", "q1", b"GET /a HTTP/1.1\r\n\r\n", http_header),
        record(
            "metadata", "m1", b"", "WARC-Concurrent-To: <a>", "WARC-Concurrent-To: <b>"
        ),
        record("revisit", "b", b"", "WARC-Refers-To: <a>", "WARC-Concurrent-To: <m1>"),
        record("revisit", "c", b"", "WARC-Refers-To: <absent>"),
        first_records[1],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).cache()
    links = captures.select(
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "original.payload_bytes",
    )
    assert collect_sorted_rows(links) == [
        ("<a>", ["<q1>"], ["<m1>", "<m2>"], None),
        ("<alone>", [], [], None),
        ("<b>", [], ["<m1>"], 4),
        ("<c>", [], [], None),
    ]
    capture = captures.filter("capture_id = '<a>'").first()
    assert (capture.response.start_line, capture.response.fields) == (
        "HTTP/1.1 404 Gone",
        {"server": "x"},
    )
    assert capture.metadata[1].fields == {"via": "a b, c"}
    captures.unpersist()


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    # These synthetic archives are deliberately corrupted.
    valid_record = record("resource", "a", b"0123456789")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "noise.warc").write_bytes(valid_record + b"noise\r\n")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    actual = warc.read_records(spark, str(tmp_path)).selectExpr(
        "offset", "record_id", "error IS NOT NULL"
    )
    assert (
        collect_sorted_rows(actual)
        == [(0, "<a>", False)] * 3 + [(len(valid_record), None, True)] * 3
    )


def test_empty_table(spark, tmp_path):
    pq.write_table(pages({}), tmp_path / "pages.parquet")
    assert collect_by_id(archived_pages(spark, str(tmp_path)), *RESULT_COLUMNS) == {}
