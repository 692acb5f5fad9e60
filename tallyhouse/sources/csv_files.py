"""Read directories of source CSV files as raw lines: ``seq``, ``folder``, ``file_name`` and ``line_text``.

``seq`` numbers the lines in file order, so each file's header has its lowest ``seq``. Reading line by line lets Spark
split a large file across tasks; `tallyhouse.sources.csv_records` reassembles multiline fields.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.schemas import BIGINT, STRING, struct
from tallyhouse.scratch import materialize
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.storage import find_statuses, resolve_hadoop_path
from tallyhouse.sources.tables import Table

FILE_KEY_COLUMNS = ["folder", "file_name"]
FILES_PER_LIST = 1_000
_MANIFEST_SCHEMA = struct(
    digest=STRING, folder=STRING, file_name=STRING, n_rows=BIGINT, checksum=BIGINT
)


class ChangedFileError(RuntimeError):
    """Raised when an archived file differs from its restored copy, which may already have been loaded."""


def list_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with ``header_seq``, ``header_text`` and ``n_lines``, the non-empty data line count."""
    return (
        lines_df.groupBy(*FILE_KEY_COLUMNS)
        .agg(
            *named_exprs(
                header_seq="min(seq)",
                header_text="min_by(line_text, seq)",
                n_lines="count_if(line_text != '')",
            )
        )
        .withColumn("n_lines", F.expr("n_lines - int(header_text != '')"))
    )


def get_data_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join lines to their file metadata in ``files_df``, dropping headers and empty lines.

    Materialize ``files_df`` first so that its size is known.
    """
    return lookup_join(lines_df, files_df, FILE_KEY_COLUMNS, spread_by="seq").filter(
        "seq > header_seq AND line_text != ''"
    )


@dataclass(frozen=True)
class CsvDirectory:
    """A directory of CSV files with headers, read recursively. Files are ordered by folder, then by name."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all files except those reported by `unread_files`."""
        return self.lines_of(self._scan(spark.read))

    def stream(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        """Stream files as they arrive. A file never spans micro-batches. Pass each batch to `lines_of`."""
        return self._scan(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )

    def lines_of(self, batch_df: DataFrame, last_seq: int = 0) -> DataFrame:
        """Assign sequence numbers to lines in file order, starting after ``last_seq``."""
        # Each task reads its block in order. Materialize the row numbers to keep them stable if input splits change.
        lines_df = materialize(
            batch_df.withColumn("row_no", F.monotonically_increasing_id()), "lines"
        )
        blocks_df = self._located(
            lines_df.groupBy("uri", "block").agg(
                *named_exprs(last_row_no="max(row_no)", n_rows="count(*)")
            )
        )
        blocks_df = materialize(
            add_running_columns(
                blocks_df,
                [],
                [*FILE_KEY_COLUMNS, "block"],
                totals={"block_end": F.col("n_rows")},
            ),
            "blocks",
        )
        return lines_df.join(
            broadcast_if_small(blocks_df), ["uri", "block"]
        ).selectExpr(
            f"{last_seq:d} + block_end - (last_row_no - row_no) AS seq",
            *FILE_KEY_COLUMNS,
            "line_text",
        )

    def unread_files(self, spark: SparkSession) -> DataFrame | None:
        """Return ``folder``, ``file_name`` and ``hidden`` for skipped files, or None if the source never skips any.

        Zero-byte files and hidden files are skipped. A file is hidden if its name or folder starts with ``_`` or
        ``.``, which is how upload tools and Spark mark in-progress writes.
        """
        visible_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        # Spark lists zero-byte files but never scans them. Convert its file listing to a DataFrame inside the JVM.
        uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            visible_df._jdf.inputFiles()
        )
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        listed_df = DataFrame(
            spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
        )
        scanned_df = self._located(visible_df.selectExpr("_metadata.file_path AS uri"))
        empty_files_df = self._located(listed_df.toDF("uri")).join(
            scanned_df, FILE_KEY_COLUMNS, "left_anti"
        )
        hidden_files_df = self._located(
            create_local_dataframe(spark, self._hidden_uris(spark), struct(uri=STRING))
        )
        hidden_files_df = hidden_files_df.join(
            scanned_df, FILE_KEY_COLUMNS, "left_anti"
        ).withColumn("hidden", F.lit(True))
        return (
            union_all([empty_files_df, hidden_files_df])
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(*named_exprs(hidden="count(hidden) > 0"))
        )

    def _hidden_uris(self, spark: SparkSession) -> Iterator[tuple[str]]:
        file_system, _ = resolve_hadoop_path(spark, self.path)
        glob_prefixes = takewhile(
            lambda prefix: find_statuses(spark, self.path, f"{prefix}*"),
            ("*/" * depth for depth in count()),
        )
        statuses = [
            status
            for prefix in glob_prefixes
            for status in find_statuses(
                spark, self.path, prefix + "{[_.]*,*._COPYING_}"
            )
        ]
        for status in statuses:
            if status.isDirectory():
                statuses += file_system.listStatus(status.getPath())
            else:
                yield (status.getPath().toUri().toString(),)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "value AS line_text",
        )

    def _located(self, df: DataFrame) -> DataFrame:
        """Add ``folder`` and ``file_name`` columns parsed from ``uri``."""
        prefix = (
            resolve_hadoop_path(df.sparkSession, self.path)[1]
            .toUri()
            .getPath()
            .rstrip("/")
            + "/"
        )
        uri_path = "regexp_replace(uri, '^[^/]*(//[^/]*)?', '')"
        relative_path = (
            f"substring(url_decode(replace({uri_path}, '+', '%2B')), {len(prefix) + 1})"
        )
        folder = f"regexp_extract({relative_path}, '(?s)^(.*)/', 1)"
        file_name = f"substring_index({relative_path}, '/', -1)"
        return df.select("*", *named_exprs(folder=folder, file_name=file_name))


@dataclass(frozen=True)
class RestoredDirectory(CsvDirectory):
    """CSV files restored from archived lines, so that a past delivery can be replayed.

    Each file is stored as a directory of part files, since a very large file cannot be written by a single task. The
    directory is named by a digest, and a manifest stores the original names, whatever their length or character set.
    A file counts as delivered once it is in the manifest. Each line is prefixed with its archive ``seq``, which
    preserves file order and lets a loaded row be traced to its archived line.
    """

    def restore(self, lines_df: DataFrame, min_deliveries: int = 1) -> None:
        """Restore the files in ``lines_df`` that are missing. Raise `ChangedFileError` if a restored file has changed.

        Streams receive them in at least ``min_deliveries`` manifest files, provided there are enough source files.
        """
        manifest = self._manifest(lines_df.sparkSession)
        lines_df = lines_df.withColumn(
            "digest", F.expr("md5(concat(length(folder), ' ', folder, file_name))")
        )
        files_df = lines_df.groupBy("digest", *FILE_KEY_COLUMNS).agg(
            *named_exprs(
                n_rows="count(*)", checksum="bit_xor(xxhash64(seq, line_text))"
            )
        )
        if manifest.exists():
            restored_df = manifest.read(_MANIFEST_SCHEMA)
            files_df = materialize(files_df.subtract(restored_df), "files")
            if changed_file := files_df.join(
                restored_df, "digest", "left_semi"
            ).first():
                raise ChangedFileError(
                    f"{changed_file.folder}/{changed_file.file_name} has changed since it was restored"
                )
            lines_df = lookup_join(
                lines_df,
                files_df.select("digest", "n_rows"),
                ["digest"],
                spread_by="seq",
                matches="n_rows",
            )
        sorted_df = lines_df.hint("rebalance", F.col("digest")).sortWithinPartitions(
            "digest", "seq"
        )
        writer = sorted_df.selectExpr(
            "digest", "concat(seq, ',', line_text) AS value"
        ).write.partitionBy("digest")
        overwrite_mode = "dynamic" if manifest.exists() else "static"
        writer.option("partitionOverwriteMode", overwrite_mode).mode("overwrite").text(
            f"{self.path}/files"
        )
        files_df.repartition(min_deliveries).write.option(
            "maxRecordsPerFile", FILES_PER_LIST
        ).parquet(manifest.path, "append")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._named(
            self._parts(spark), self._manifest(spark).read(_MANIFEST_SCHEMA)
        )

    def stream(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        """Stream the manifest, so that all parts of a file are processed in the same micro-batch."""
        reader = spark.readStream.schema(_MANIFEST_SCHEMA).option(
            "maxFilesPerTrigger", max(files_per_batch // FILES_PER_LIST, 1)
        )
        return reader.parquet(self._manifest(spark).path)

    def lines_of(self, batch_df: DataFrame, last_seq: int = 0) -> DataFrame:
        """Read the lines for a batch of manifest entries. Lines already have a ``seq``, so ``last_seq`` is ignored."""
        spark = batch_df.sparkSession
        manifest_rows = batch_df.collect()
        parts_df = self._parts(spark).filter(
            F.col("digest").isin([row.digest for row in manifest_rows])
        )
        return self._named(
            parts_df, create_local_dataframe(spark, manifest_rows, _MANIFEST_SCHEMA)
        )

    def unread_files(self, spark: SparkSession) -> None:
        return None

    def _manifest(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.path}/manifest")

    def _parts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("value string, digest string").text(
            f"{self.path}/files", lineSep="\n"
        )

    def _named(self, parts_df: DataFrame, files_df: DataFrame) -> DataFrame:
        seq, line_text = named_exprs(
            seq="bigint(substring_index(value, ',', 1))",
            line_text="substring(value, instr(value, ',') + 1)",
        )
        return lookup_join(
            parts_df, files_df, ["digest"], spread_by="value", matches="n_rows"
        ).select(seq, *FILE_KEY_COLUMNS, line_text)
