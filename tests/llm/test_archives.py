"""Tests for converting ARC to WARC and reading it back. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.llm.arc import parse_arc, read_arc
from tallyhouse.llm.warc import convert_arc, parse_warc, read_warc, resolve_revisits
from tests.comparing import assert_rows_equal

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Every byte value, plus lines that look like record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256)) * 4
    + b"\nhttp://inner/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    content_type: str = "text/html",
) -> bytes:
    v2_fields = (
        " 302 fac069150613fe55599cc7fa88aa089d http://moved/ 209 old.arc"
        if version == 2
        else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file_header(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Test\nURL ...\n" % version,
        "19960923000000",
        "text/plain",
    )


def members(path: Path) -> list[bytes]:
    gzip_members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        gzip_members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return gzip_members


@pytest.fixture(scope="module")
def arc_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("arc")
    v1_records = [
        make_arc_record(
            1,
            "http://a/with space",
            HTTP_HEADER + EDGE_CASE_PAYLOAD,
            "19970101",
            "text/html; charset=x",
        ),
        make_arc_record(1, "dns:a", b"192.0.2.1", "19961399000000", "text/dns"),
        make_arc_record(1, "-", HTTP_HEADER),
        make_arc_record(1, "http://a/huge", HTTP_HEADER + b"x" * (17 << 20)),
        make_arc_record(1, "http://a/cut", HTTP_HEADER + EDGE_CASE_PAYLOAD + b"lost")[
            :-5
        ],
    ]
    v2_records = [
        make_arc_record(
            2, "http://b/first", b"HTTP/1.0 302 Found\n\n" + EDGE_CASE_PAYLOAD
        )
    ]
    v2_records += [
        make_arc_record(
            2, "http://b/copy", HTTP_HEADER + EDGE_CASE_PAYLOAD, "19980101000000"
        )
    ] * 50
    v2_records += [make_arc_record(2, "http://b/small", HTTP_HEADER + b"s" * 999)] * 2
    (output_dir / "one.arc").write_bytes(make_arc_file_header(1) + b"".join(v1_records))
    (output_dir / "two.arc.gz").write_bytes(
        b"".join(
            map(gzip.compress, [make_arc_file_header(2), b"no header\n", *v2_records])
        )
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def warc_dir(small_batches, arc_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc") / "new"
    captures = read_arc(small_batches, arc_dir).withColumns(
        {"digest": F.lit(1), "record_id": F.lit(2)}
    )
    errors_df = convert_arc(captures, str(output_dir), records_per_file=10)
    assert_rows_equal(
        errors_df.select("problem"), [("truncated",), ("unreadable header line",)]
    )
    return output_dir


def test_reads_arc_v1_and_v2_headers(spark, arc_dir):
    captures = read_arc(spark, arc_dir).filter(
        "url IN ('http://a/with space', 'dns:a', 'http://b/first')"
    )
    assert_rows_equal(
        captures.select(
            "version", "captured_at", "content_type", "status", "location", "payload"
        ),
        [
            (
                1,
                datetime(1997, 1, 1),
                "text/html; charset=x",
                None,
                None,
                EDGE_CASE_PAYLOAD,
            ),
            (1, datetime(1996, 9, 23), "text/dns", None, None, b"192.0.2.1"),
            (
                2,
                datetime(1996, 11, 4, 14, 21, 3),
                "text/html",
                302,
                "http://moved/",
                EDGE_CASE_PAYLOAD,
            ),
        ],
    )


def test_parse_arc_handles_incorrect_length_and_concatenated_files():
    bad_length_record = make_arc_record(1, "http://a/1", b"12345\nmore\nlines").replace(
        b" 16\n", b" 2\n"
    )
    content = (
        make_arc_file_header(1)
        + bad_length_record
        + make_arc_record(1, "http://a/2", b"ok")
        + make_arc_file_header(2)
        + make_arc_record(2, "http://a/3", b"")
    )
    records = list(parse_arc(io.BytesIO(content)))
    assert [row.get("url") for row in records] == [
        "http://a/1",
        None,
        "http://a/2",
        "http://a/3",
    ]
    assert all(
        content[row["offset"] :].startswith(row["url"].encode())
        for row in records
        if not row["problem"]
    )


def test_truncated_gzip_returns_readable_records_and_error(spark, tmp_path):
    records = [
        make_arc_file_header(1),
        make_arc_record(1, "http://a/1", b"ok"),
        make_arc_record(1, "http://a/2", EDGE_CASE_PAYLOAD),
    ]
    (tmp_path / "cut.arc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-60])
    result = read_arc(spark, str(tmp_path)).selectExpr("url", "left(problem, 18)")
    assert_rows_equal(result, [("http://a/1", None), (None, "broken compression")])


def test_writes_one_standard_warc_record_per_gzip_member(warc_dir):
    files = [
        list(filter(None, members(path)))
        for path in warc_dir.glob("*.warc.gz")
        if path.stat().st_size
    ]
    assert all(
        [b"WARC-Type: warcinfo" in member for member in file]
        == [True] + [False] * (len(file) - 1)
        for file in files
    )
    assert max(map(len, files)) == 11 and sum(map(len, files)) == 58 + len(files)
    [member] = [
        member
        for file in files
        for member in file
        if b"WARC-Target-URI: dns:a" in member
    ]
    raw_headers, block = member.split(b"\r\n\r\n", 1)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"192.0.2.1").digest()).decode()
    assert raw_headers.startswith(b"WARC/1.1\r\n") and block == b"192.0.2.1\r\n\r\n"
    assert uuid.UUID(headers.pop("WARC-Record-ID").strip("<>")).version == 5
    assert headers == {
        "WARC-Type": "resource",
        "WARC-Date": "1996-09-23T00:00:00Z",
        "WARC-Target-URI": "dns:a",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": digest,
        "Content-Type": "text/dns",
        "Content-Length": "9",
    }


def test_large_duplicates_become_revisits_of_earliest_capture(small_batches, warc_dir):
    records = read_warc(small_batches, str(warc_dir))
    assert_rows_equal(
        records.filter("record_type = 'revisit'")
        .select("http_head", "payload")
        .distinct(),
        [(HTTP_HEADER, b"")],
    )
    resolved_df = resolve_revisits(
        records, cut=F.col("headers")["warc-truncated"], source=F.col("url")
    )

    def make_expected_row(
        url: str,
        record_type: str,
        payload: bytes,
        original_url: str | None = None,
        truncation_reason: str | None = None,
    ) -> tuple:
        return (
            url,
            record_type,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            original_url,
            truncation_reason,
            None,
        )

    assert_rows_equal(
        resolved_df.select(
            "url",
            "record_type",
            "payload_bytes",
            "payload_digest",
            "original.source",
            "cut",
            "problem",
        ),
        [
            make_expected_row(
                "http://a/with%20space", "revisit", EDGE_CASE_PAYLOAD, "http://b/first"
            ),
            make_expected_row("dns:a", "resource", b"192.0.2.1"),
            make_expected_row("about:blank", "response", b""),
            make_expected_row("http://a/huge", "response", b"x" * (17 << 20)),
            make_expected_row(
                "http://a/cut",
                "response",
                EDGE_CASE_PAYLOAD,
                truncation_reason="unspecified",
            ),
            make_expected_row("http://b/first", "response", EDGE_CASE_PAYLOAD),
            *[
                make_expected_row(
                    "http://b/copy", "revisit", EDGE_CASE_PAYLOAD, "http://b/first"
                )
            ]
            * 50,
            *[make_expected_row("http://b/small", "response", b"s" * 999)] * 2,
        ],
    )


def test_record_ids_are_deterministic_and_unique(spark, arc_dir, warc_dir, tmp_path):
    convert_arc(read_arc(spark, arc_dir), str(tmp_path / "again"))
    first_run_df, second_run_df = (
        read_warc(spark, str(output_dir)).filter("url IS NOT NULL")
        for output_dir in (warc_dir, tmp_path / "again")
    )
    assert_rows_equal(
        second_run_df.select("record_id", "refers_to"),
        first_run_df.select("record_id", "refers_to").distinct(),
    )


def test_convert_arc_fails_if_output_dir_exists(spark, arc_dir, warc_dir):
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(read_arc(spark, arc_dir).limit(0), str(warc_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert_arc(read_arc(spark, str(tmp_path)), str(tmp_path / "new")).isEmpty()
    assert resolve_revisits(read_warc(spark, str(tmp_path / "new"))).isEmpty()


def test_reports_corrupt_warc_records():
    valid_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nWARC-Block-Digest: sha1:%b\r\n"
        % (hashlib.sha1(b"abc").hexdigest().encode())
    )
    valid_record += b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    records = list(
        parse_warc(
            io.BytesIO(
                valid_record
                + valid_record.replace(b"abc", b"abd")
                + b"stray\nlines\n"
                + valid_record
                + valid_record[:-6]
            )
        )
    )
    assert [row["problem"] for row in records] == [
        None,
        "block digest differs",
        "unreadable header",
        None,
        "truncated",
    ]
    assert records[0]["headers"]["note"] == "two lines"
