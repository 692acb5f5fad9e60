"""Read and write WARC 1.1 archives, and convert legacy ARC archives to WARC."""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.archive_files import (
    read_block,
    read_records,
    split_http,
    write_records,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# The standard WARC-Profile URI for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_RECORD_SCHEMA = """offset long, record_type string, record_id string, url string, refers_to string, payload_digest string,
    headers map<string, string>, http_head binary, payload binary"""
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_WARCINFO_BLOCK = b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
_SHA1_PATTERN = re.compile("sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))")
# Maps the Base32 alphabet used in archives to the digits that int(..., 32) accepts.
_BASE32_TO_BASE32HEX = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuv"
)


def convert_arc(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> DataFrame:
    """Write the output of `arc.read_arc` as WARC files to the new directory ``path``, and return any read errors.

    Record IDs are derived only from each capture's location and content, so they are stable across reruns. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the capture with the lowest ``precedence`` (the earliest by
    default, with ties broken by record ID) becomes a ``response`` and the rest become ``revisit`` records. Content
    without HTTP headers becomes a ``resource``. Payloads are read twice, and duplicates are detected by digest only.

    Payloads of any length, including empty ones, are stored in full. Truncated captures are flagged and excluded from
    deduplication. A missing URL defaults to ``about:blank``, and a missing date to the Unix epoch. Unreadable byte
    ranges are not written; they are returned along with the truncated captures as ``file``, ``offset`` and
    ``problem``. Empty input produces a directory with no records. Extra columns are ignored.
    """
    id_fields = "substring_index(file, '/', -1), string(offset), url, string(unix_micros(captured_at)), sha1(payload)"
    records = captures.select(
        *"file offset problem ip_address content_type http_head payload".split(),
        _make_record_id(F.expr(f"concat_ws(' ', {id_fields})")).alias("record_id"),
        (F.col("captured_at") if precedence is None else precedence).alias(
            "precedence"
        ),
        *named_exprs(
            url="replace(nvl(url, 'about:blank'), ' ', '%20')",
            date="replace(string(timestampadd(SECOND, nvl(unix_seconds(captured_at), 0), "
            "TIMESTAMP_NTZ '1970-01-01 00:00:00')), ' ', 'T') || 'Z'",
            digest="sha1(payload)",
            # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
            content=f"if(problem IS NULL AND length(payload) >= {min_revisit_bytes:d}, xxhash64(payload), NULL)",
        ),
    )
    metadata = materialize(
        records.drop("ip_address", "content_type", "http_head", "payload"), "captures"
    )
    originals = (
        metadata.filter("content IS NOT NULL")
        .groupBy("digest", "content")
        .agg(
            *named_exprs(
                copies="count(*)",
                original="min(struct(precedence, record_id, url, date))",
            )
        )
        .filter("copies > 1")
    )
    joined = lookup_join(
        records.filter("payload IS NOT NULL"),
        materialize(originals, "originals"),
        ["digest", "content"],
        spread_by="record_id",
        how="left",
        matches="copies",
    ).withColumn(
        "original", F.expr("if(original.record_id != record_id, original, NULL)")
    )
    header_exprs = {
        "WARC-Type": "if(original IS NOT NULL, 'revisit', if(length(http_head) > 0, 'response', 'resource'))",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "url",
        "WARC-IP-Address": "nullif(ip_address, '0.0.0.0')",
        "WARC-Profile": f"if(original IS NOT NULL, '{IDENTICAL_PAYLOAD_PROFILE}', NULL)",
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": "original.date",
        "WARC-Truncated": "if(problem = 'truncated', 'unspecified', NULL)",
        "Content-Type": f"if(length(http_head) > 0, '{HTTP_RESPONSE_CONTENT_TYPE}', nvl(content_type, 'application/octet-stream'))",
    }
    header_map = F.create_map(
        *chain.from_iterable(
            (F.lit(name), F.expr(value)) for name, value in header_exprs.items()
        )
    )
    content_columns = named_exprs(
        payload_digest="digest",
        http_head="http_head",
        payload="if(original IS NULL, payload, X'')",
    )
    write_warc(
        joined.select(header_map.alias("headers"), *content_columns),
        path,
        records_per_file,
        compression_level,
    )
    return metadata.filter("problem IS NOT NULL").select("file", "offset", "problem")


def _make_record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record ID."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def write_warc(
    records: DataFrame,
    path: str,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write ``headers`` (a map), ``http_head``, ``payload`` and the hex SHA-1 ``payload_digest`` as ``.warc.gz``.

    Null headers are omitted, and the length and block digest are added. Each file starts with a ``warcinfo`` record.
    """
    escaped_value = r"replace(replace(header.value, '\r', '%0D'), '\n', '%0A')"
    header_lines = rf"array_join(transform(map_entries(headers), header -> header.key || ': ' || {escaped_value} || '\r\n'), '')"
    rows = records.select(
        *named_exprs(lines=f"binary({header_lines})", digest="unhex(payload_digest)"),
        "http_head",
        "payload",
    )
    write_records(
        rows, path, ".warc.gz", _serialise_file, records_per_file, compression_level
    )


def _serialise_file(rows: Iterator[dict]) -> Iterator[bytes]:
    for index, row in enumerate(rows):
        if not index:
            first_headers = _read_headers(io.BytesIO(row["lines"]))
            record_id = uuid.uuid5(
                uuid.NAMESPACE_URL, first_headers["warc-record-id"]
            ).urn
            header_lines = f"WARC-Type: warcinfo\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {first_headers['warc-date']}\r\n"
            yield _serialise_record(
                header_lines.encode() + b"Content-Type: application/warc-fields\r\n",
                _WARCINFO_BLOCK,
            )
        digest_header = (
            b"WARC-Payload-Digest: sha1:%b\r\n" % base64.b32encode(row["digest"])
            if row["digest"]
            else b""
        )
        yield _serialise_record(
            row["lines"] + digest_header,
            (row["http_head"] or b"") + (row["payload"] or b""),
        )


def _serialise_record(header_lines: bytes, block: bytes) -> bytes:
    template = b"WARC/1.1\r\n%bWARC-Block-Digest: sha1:%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    return template % (
        header_lines,
        base64.b32encode(hashlib.sha1(block).digest()),
        len(block),
        block,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, returning one row per record.

    The columns are ``file``, ``offset`` (in the decompressed file), ``record_type``, ``record_id``, ``url``,
    ``refers_to``, the declared ``payload_digest`` (hex SHA-1), ``headers`` (keyed by lowercase name),
    ``http_head``, ``payload`` and ``problem``. ``problem`` is set for truncated records, block digest mismatches
    and byte ranges with no readable header. After an unreadable range, parsing resumes at the next record.
    """
    return read_records(spark, path, parse_warc, _RECORD_SCHEMA)


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            if not is_resyncing:
                yield {"offset": offset, "problem": "unreadable header"}
            is_resyncing = True
            continue
        is_resyncing = False
        length = int(headers["content-length"])
        block, problem = read_block(stream, length), None
        if len(block) < length:
            problem = "truncated"
        elif _to_hex_digest(headers.get("warc-block-digest", "")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            problem = "block digest differs"
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        yield {
            column: headers.get(name) for column, name in _HEADER_COLUMNS.items()
        } | {
            "offset": offset,
            "payload_digest": _to_hex_digest(headers.get("warc-payload-digest", "")),
            "headers": headers,
            "http_head": http_head,
            "payload": payload,
            "problem": problem,
        }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _to_hex_digest(labelled_digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to lowercase hex. Return None for any other input."""
    match = _SHA1_PATTERN.fullmatch(labelled_digest.lower())
    return match and (
        match[2] or f"{int(match[1].translate(_BASE32_TO_BASE32HEX), 32):040x}"
    )


def resolve_revisits(records: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return payload metadata for each capture from `read_warc`, resolving revisits to their original records.

    The columns are ``record_id``, ``record_type``, ``url``, ``problem``, the ``extra_columns``, ``payload_bytes`` and
    ``payload_digest`` (both computed from the stored bytes), and ``original``, which for a revisit includes the
    original record's ``extra_columns``. The last three are null for a revisit whose original is not in ``records``.
    """
    payload_info = F.struct(
        *named_exprs(
            payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
        ),
        *extra_columns,
    )
    captures = records.filter(
        "record_type IN ('response', 'resource', 'revisit')"
    ).withColumns(extra_columns)
    output_columns = ["record_id", "record_type", "url", "problem", *extra_columns]
    captures = materialize(
        captures.select(*output_columns, "refers_to", payload_info.alias("own")),
        "captures",
    )
    revisit_counts = (
        captures.filter("record_type = 'revisit'")
        .groupBy("refers_to")
        .agg(*named_exprs(visits="count(*)"))
    )
    originals_by_id = captures.filter("record_type != 'revisit'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = materialize(
        originals_by_id.agg(*named_exprs(original="min(own)")).join(
            revisit_counts, "refers_to"
        ),
        "originals",
    )
    return (
        lookup_join(
            captures,
            originals,
            ["refers_to"],
            spread_by="record_id",
            how="left",
            matches="visits",
        )
        .withColumn("full", F.expr("if(record_type = 'revisit', original, own)"))
        .select(
            *output_columns, "full.payload_bytes", "full.payload_digest", "original"
        )
    )
