"""Parquet tables on any Hadoop file system, and the warehouse directory layout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.storage import path_exists

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Parquet has no transactions, so a table supports only one writer at a time."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def is_committed(self) -> bool:
        """Return whether the last `replace` completed, based on Spark's ``_SUCCESS`` marker."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def partition(self, column: str, value: object) -> "Table":
        """Return a single partition as a table. Overwriting it does not affect other partitions."""
        return Table(self.spark, f"{self.path}/{column}={value}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table's current rows. If a schema is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        if not self.exists():
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or overwrite the table, and return a DataFrame backed by the written files."""
        self._overwrite(rows, "static", partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def replace_partitions(self, rows: DataFrame, *partition_cols: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwrite(rows, "dynamic", partition_cols)

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number of rows written."""
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.path, mode="append"
        )
        return observation.get["rows"]

    def _overwrite(
        self, rows: DataFrame, overwrite_mode: str, partition_by: Sequence[str]
    ) -> None:
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode).option(
            _SUCCESS_MARKER_OPTION, "true"
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(partition_by) or None
        )


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, laid out as ``<root>/<layer>/<name>``."""

    spark: SparkSession
    root: str

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def raw(self, name: str) -> Table:
        """Return a table of typed source rows, before cleaning."""
        return self.table("raw", name)

    def clean(self, name: str) -> Table:
        """Return the output table of a cleaning step."""
        return self.table("clean", name)

    def star(self, name: str) -> Table:
        """Return a dimension or fact table."""
        return self.table("star", name)

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected lines or rows with their rejection reasons."""
        return self.table("quarantine", name)

    def audit(self, name: str) -> Table:
        """Return an audit table of runs or source files."""
        return self.table("audit", name)

    def report(self, name: str) -> Table:
        """Return a summary report table."""
        return self.table("reports", name)
