"""Read and write web archive files. I/O uses Spark's built-in reader and writer, so any Hadoop file system is
supported, and failed or duplicate task attempts leave no partial files."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import BATCH_BYTES, prepare_workers
from tallyhouse.sources.storage import find, move_files

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_ROW_OVERHEAD_BYTES = 1024


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``parse`` to each plain or gzipped file under ``path``, adding ``file`` and ``problem`` columns.

    A task holds one raw file (up to 2 GB) in memory and decompresses it record by record. On a decompression
    error, the rest of the file is skipped and a row with only ``file`` and ``problem`` set is emitted.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(f"file string, {schema_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, OSError, zlib.error) as error:
            yield {"problem": f"broken compression: {error}"}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            rows = (
                record | {"file": file["path"]}
                for record in parse_file(file["content"])
            )
            yield from to_record_batches(rows, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_partition, schema)


def write_records(
    df: DataFrame,
    path: str,
    extension: str,
    serialize: Callable[[Iterator[dict]], Iterator[bytes]],
    records_per_file: int,
    compression_level: int,
) -> None:
    """Write files with one gzip member per record to the new directory ``path``.

    ``serialize`` takes the rows of one file and yields the file's header record followed by one record per row.
    """
    spark = df.sparkSession
    prepare_workers(spark)

    def build_gzip_members(partition_rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in partition_rows:
            for record in serialize(
                _take_rows(records_per_file, first_row, partition_rows)
            ):
                member = zlib.compress(record, compression_level, _GZIP_WBITS)
                if member[-1]:
                    member += zlib.compress(b"", compression_level, _GZIP_WBITS)
                yield {"member": member[:-1]}

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            build_gzip_members(row for batch in batches for row in batch.to_pylist()),
            None,
        )

    # The text writer copies bytes unchanged but appends a separator to each value. A gzip member ends with the high
    # byte of its uncompressed size, so a NUL separator completes it (or the empty member added if that byte is nonzero).
    members_df = df.mapInArrow(serialize_partition, "member binary").selectExpr(
        "string(member)"
    )
    members_df.write.option("maxRecordsPerFile", records_per_file + 1).text(
        path, compression="none", lineSep="\0"
    )
    base_paths = [
        f"{path}/{name.removesuffix('.txt')}"
        for name in find(spark, path, "part-*.txt")
    ]
    move_files(
        spark, {f"{base_path}.txt": base_path + extension for base_path in base_paths}
    )


def _take_rows(
    count: int, first_row: dict, remaining_rows: Iterator[dict]
) -> Iterator[dict]:
    yield first_row
    yield from (row for _, row in zip(range(count - 1), remaining_rows))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema | None
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, bounded by the size of their binary values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating memory for a possibly corrupt length."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the closing blank line) and payload. Other content has no headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().strip(b"\r\n"):
        pass
    return block[: stream.tell()], stream.read()
