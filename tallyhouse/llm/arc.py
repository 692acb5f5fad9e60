"""Reader for the legacy ARC web archive format, versions 1 and 2.

A file starts with a ``filedesc://`` record whose content specifies the version. Each record consists of a header
line, a content block of the length declared in the header, and a newline.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.archive_files import read_block, read_records, split_http

# Header fields by ARC version. Older crawlers left spaces in URLs and content types, and wrote truncated dates.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    r" (?P<status>-|\d{1,3}) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
)
_LENGTH_PATTERN = r" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN, re.ASCII),
    2: re.compile(
        _HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII
    ),
}

_RECORD_SCHEMA = """offset long, version int, url string, ip_address string, date string, file_date string,
    content_type string, status string, checksum string, location string, http_head binary, payload binary"""


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files under ``path`` into a DataFrame with one row per record.

    The columns are ``file``, ``offset`` (in the decompressed file), ``version``, ``url``, ``ip_address``,
    ``content_type``, version 2's ``status``, ``checksum`` and ``location``, ``http_head``, ``payload``, ``problem``
    and ``captured_at``. A ``-`` field is read as null, and an invalid record date falls back to the file date.

    Corrupt data never fails the job and is always reported. A truncated record keeps its partial content and has
    ``problem`` set to ``truncated``. A section with no valid header produces one row with a ``problem`` and a null
    payload, and parsing resumes at the next valid header.
    """
    timestamp_exprs = (
        f"try_to_timestamp(rpad({name}, 14, '0') || 'Z', 'yyyyMMddHHmmssX')"
        for name in ("date", "file_date")
    )
    return (
        read_records(spark, path, parse_arc, _RECORD_SCHEMA)
        .withColumns(
            {
                "captured_at": F.coalesce(*map(F.expr, timestamp_exprs)),
                "status": F.col("status").cast("int"),
            }
        )
        .drop("date", "file_date")
    )


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an ARC stream. Supports concatenated files, each with its own version."""
    version = 1
    file_date = None
    is_resyncing = False
    next_offset = 0
    while line := stream.readline():
        offset = next_offset
        next_offset = next_offset + len(line)
        if not line.strip():
            continue
        is_file_header = line.startswith(b"filedesc://")
        header = _parse_header(line, 1 if is_file_header else version)
        if not header:
            if not is_resyncing:
                yield {
                    "offset": offset,
                    "version": version,
                    "problem": "unreadable header line",
                }
            is_resyncing = True
            continue
        length = int(header.pop("length"))
        block = read_block(stream, length)
        is_resyncing = False
        next_offset = next_offset + len(block)
        if is_file_header:
            version = int(block[:1]) if block[:1].isdigit() else None
            file_date = header["date"]
            continue
        http_head, payload = split_http(block)
        metadata = {"offset": offset, "version": version, "file_date": file_date}
        error = "truncated" if len(block) < length else None
        yield header | metadata | {
            "http_head": http_head,
            "payload": payload,
            "problem": error,
        }


def _parse_header(line: bytes, version: int | None) -> dict | None:
    if version not in HEADER_PATTERNS or not line.rstrip()[-1:].isdigit():
        return None
    match = HEADER_PATTERNS[version].fullmatch(line.decode(errors="replace"))
    return match and {
        name: None if value in ("-", "") else value
        for name, value in match.groupdict().items()
    }
