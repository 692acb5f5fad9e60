"""Storage for the spread time series: five-field JSON Lines, partitioned by day or by book and ten-minute window.

The monitor, backfill and compaction jobs share one layout of plain files that any JSON reader can open. A directory
supports only one writer at a time. Staging data and metadata are stored in subdirectories prefixed with ``_``.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import time_bucket_start, format_iso_timestamp, to_utc
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sets import union_all
from tallyhouse.schemas import BIGINT, DOUBLE, STRING, struct
from tallyhouse.scratch import materialize, short_lived_scratch
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.rewrites import PartitionRewrite
from tallyhouse.sources.storage import find, move_files, path_exists, write_file
from tallyhouse.sources.tables import Table

FIELDS = ["orderbook_timestamp", "book", "bid", "ask", "spread"]
BATCH_SECONDS = 600
FOLDERS_PER_REWRITE = 5_000

_RECORD_TYPES = dict(zip(FIELDS, [STRING, STRING, DOUBLE, DOUBLE, DOUBLE]))
_SORT_COLUMNS = ["orderbook_timestamp", "bid", "ask"]
_REBUILT_PERIODS_SCHEMA = struct(book=STRING, period=STRING, last_seq=BIGINT)


@dataclass(frozen=True)
class PartitionLayout:
    """Partition columns defined as SQL expressions. The last one is the *period*, which sorts chronologically."""

    folders: dict[str, str]
    one_file_each: bool

    @property
    def period(self) -> str:
        return list(self.folders)[-1]


# All books share a daily partition, which Spark splits into multiple files only if it is too large for one task.
DAILY_LAYOUT = PartitionLayout(
    {"day_key": "left(orderbook_timestamp, 10)"}, one_file_each=False
)
# batch_start is formatted like 20201013T0910.
TEN_MINUTE_LAYOUT = PartitionLayout(
    {
        "batch_book": "book",
        "batch_start": "translate(left(orderbook_timestamp, 15), '-:', '') || '0'",
    },
    one_file_each=True,
)


@dataclass(frozen=True)
class SpreadFiles:
    spark: SparkSession
    directory: str
    layout: PartitionLayout = DAILY_LAYOUT

    def read(self) -> DataFrame:
        """Read the records and their partition columns. Each appears exactly once, even during a pending rewrite."""
        stored_df = self._scan()
        pending_df = self._rewrite.unfinished()
        if pending_df is None:
            return stored_df
        partition_cols = list(self.layout.folders)
        unchanged_df = stored_df.join(
            pending_df.select(*partition_cols).distinct(), partition_cols, "left_anti"
        )
        return union_all([unchanged_df, pending_df]).select(*stored_df.columns)

    def append(self, quotes_df: DataFrame, batch_name: str) -> None:
        """Append one record per quote. Retrying the most recent call is idempotent, whether or not it completed.

        Files are staged, marked with ``batch_name``, and then moved into their partitions. Quotes already covered by
        a `rebuild` are skipped.
        """
        self._finish()
        partition_cols = list(self.layout.folders)
        marker_path = f"{self._arrivals}/_batch-{batch_name}"
        if not path_exists(self.spark, marker_path):
            records_df = self._not_rebuilt(self._records(quotes_df)).select(
                *FIELDS, *partition_cols
            )
            writer = records_df.hint(
                "rebalance", *map(F.col, partition_cols)
            ).write.option("partitionOverwriteMode", "static")
            writer.partitionBy(*partition_cols).json(self._arrivals, "overwrite")
            write_file(self.spark, marker_path)
            self._finish()

    def rebuild(self, quotes_df: DataFrame, books: Collection[str]) -> None:
        """Replace the records for ``books`` in the partitions covered by ``quotes_df``, preserving all others."""
        self._finish()
        partition_cols = list(self.layout.folders)
        records_df = self._records(quotes_df)
        with short_lived_scratch(self.spark):
            if path_exists(self.spark, self.directory):
                records_df = materialize(records_df, "records")
                periods = records_df.agg(F.collect_set(self.layout.period)).first()[0]
                other_books_df = self._scan().filter(
                    F.col(self.layout.period).isin(periods)
                    & ~F.col("book").isin(*books)
                )
                records_df = union_all(
                    [
                        records_df,
                        other_books_df.join(
                            records_df.select(*partition_cols).distinct(),
                            partition_cols,
                            "left_semi",
                        ),
                    ]
                )
            self._rewrite.run(records_df)

    def compact(self) -> None:
        """Compact and sort each closed partition that has received new files since its last compaction.

        A partition is closed once a later period has records. Cost scales with the changed partitions tracked in the
        journal; no other partition is listed, read or written.
        """
        self._finish()
        if not path_exists(self.spark, self._journal):
            return
        with short_lived_scratch(self.spark):
            journal_df = self.spark.read.text(self._journal).distinct()
            changed_df = materialize(
                journal_df.selectExpr(
                    "value", "substring_index(value, '=', -1) AS period"
                ),
                "changed",
            )
            is_closed = F.col("period") < changed_df.agg(F.max("period")).first()[0]
            closed_df, last_compacted = (
                changed_df.filter(is_closed).orderBy("value"),
                "",
            )
            while partition_paths := [
                row.value
                for row in closed_df.filter(F.col("value") > last_compacted).take(
                    FOLDERS_PER_REWRITE
                )
            ]:
                self._rewrite.run(
                    self._scan([f"{self.directory}/{path}" for path in partition_paths])
                )
                last_compacted = partition_paths[-1]
            changed_df.filter(~is_closed).select("value").write.mode("overwrite").text(
                self._journal
            )

    def with_places(self) -> DataFrame:
        """Return the records with their relative ``file_path``, ``line_no`` within the file, and ``is_closed`` flag."""
        self._finish()
        position_cols = named_exprs(
            file_path=f"substring_index(_metadata.file_path, '/', -{len(self.layout.folders) + 1})",
            block="_metadata.file_block_start",
            row_no="monotonically_increasing_id()",
        )
        records_df = self._scan().select("*", *position_cols)
        numbered_df = add_running_columns(
            records_df, ["file_path"], ["block", "row_no"], totals={"line_no": F.lit(1)}
        )
        latest_period = records_df.agg(F.max(self.layout.period)).first()[0]
        return numbered_df.withColumn(
            "is_closed", F.col(self.layout.period) < latest_period
        ).drop("block", "row_no")

    @property
    def _schema(self) -> StructType:
        return struct(**_RECORD_TYPES, **dict.fromkeys(self.layout.folders, STRING))

    @property
    def _arrivals(self) -> str:
        return f"{self.directory}/_arrivals"

    @property
    def _journal(self) -> str:
        return f"{self.directory}/_changed/folders"

    @property
    def _rebuilt(self) -> Table:
        return Table(self.spark, f"{self.directory}/_rebuilt/periods")

    @property
    def _rewrite(self) -> PartitionRewrite:
        return PartitionRewrite(self.spark, f"{self.directory}/_rewrite", self._install)

    def _finish(self) -> None:
        """Complete any pending rewrite and move any fully staged batch into its partitions."""
        self._rewrite.finish()
        for marker in find(self.spark, self._arrivals, "_batch-*"):
            if staged_files := find(
                self.spark, self._arrivals, "*=*/" * len(self.layout.folders) + "part-*"
            ):
                changed_partitions = "\n".join(
                    {file.rpartition("/")[0] for file in staged_files}
                )
                write_file(
                    self.spark,
                    f"{self._journal}/{len(staged_files)}{marker}.txt",
                    changed_partitions.encode(),
                )
                move_files(
                    self.spark,
                    {
                        f"{self._arrivals}/{file}": f"{self.directory}/{file}"
                        for file in staged_files
                    },
                )

    def _scan(self, paths: list[str] | None = None) -> DataFrame:
        if paths is None and not path_exists(self.spark, self.directory):
            return create_local_dataframe(self.spark, [], self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.directory)
            .json(paths or self.directory)
        )

    def _records(self, quotes_df: DataFrame) -> DataFrame:
        timestamped_df = quotes_df.withColumn(
            "orderbook_timestamp", format_iso_timestamp("captured_at")
        )
        return timestamped_df.select(
            "seq", *FIELDS, *named_exprs(**self.layout.folders)
        )

    def _not_rebuilt(self, records_df: DataFrame) -> DataFrame:
        if not self._rebuilt.exists():
            return records_df
        by_book_period = self._rebuilt.read(_REBUILT_PERIODS_SCHEMA).groupBy(
            "book", F.col("period").alias(self.layout.period)
        )
        high_watermarks_df = by_book_period.agg(*named_exprs(last_seq="max(last_seq)"))
        joined_df = lookup_join(
            records_df,
            high_watermarks_df,
            ["book", self.layout.period],
            spread_by="seq",
            how="left",
        )
        return joined_df.filter("(seq <= last_seq) IS NOT TRUE")

    def _install(self, records_df: DataFrame) -> None:
        partition_cols = list(map(F.col, self.layout.folders))
        repartitioned_df = (
            records_df.repartition(*partition_cols)
            if self.layout.one_file_each
            else records_df.hint("rebalance", *partition_cols)
        )
        sorted_df = repartitioned_df.select(*self._schema.names).sortWithinPartitions(
            *partition_cols, *_SORT_COLUMNS
        )
        writer = sorted_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*self.layout.folders)
        writer.json(self.directory, "overwrite")
        if "seq" in records_df.columns:
            by_book_period = records_df.groupBy(
                "book", F.col(self.layout.period).alias("period")
            )
            self._rebuilt.append(by_book_period.agg(*named_exprs(last_seq="max(seq)")))


def read_days(spark: SparkSession, directory: str) -> DataFrame:
    """Read daily partitions, parsing the timestamp and deriving ``record_date`` from the partition value."""
    return _with_time_columns(SpreadFiles(spark, directory).read()).selectExpr(
        *FIELDS, "date(day_key) AS record_date"
    )


def read_batches(spark: SparkSession, directory: str) -> DataFrame:
    """Read ten-minute batches with each record's file path and, for closed batches, its line number."""
    records_df = _with_time_columns(
        SpreadFiles(spark, directory, TEN_MINUTE_LAYOUT).with_places()
    )
    line_no_expr = "if(is_closed, line_no, NULL) AS line_no"
    return records_df.selectExpr(
        "book",
        "window_start",
        "is_closed",
        line_no_expr,
        *_SORT_COLUMNS,
        "spread",
        "file_path",
    )


def list_batches(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per ten-minute batch with its record count, time range and path relative to ``directory``."""
    return (
        _with_time_columns(SpreadFiles(spark, directory, TEN_MINUTE_LAYOUT).read())
        .withColumn(
            "batch_path",
            F.expr("concat('batch_book=', batch_book, '/batch_start=', batch_start)"),
        )
        .groupBy("book", "window_start", "batch_path")
        .agg(
            *named_exprs(
                n_records="count(*)",
                first_timestamp="min(orderbook_timestamp)",
                last_timestamp="max(orderbook_timestamp)",
            )
        )
        .select(
            "book",
            "window_start",
            "n_records",
            "first_timestamp",
            "last_timestamp",
            "batch_path",
        )
    )


def _with_time_columns(records_df: DataFrame) -> DataFrame:
    parsed_df = records_df.withColumn(
        "orderbook_timestamp", to_utc(F.col("orderbook_timestamp"))
    )
    return parsed_df.withColumn(
        "window_start", time_bucket_start("orderbook_timestamp", BATCH_SECONDS)
    )
