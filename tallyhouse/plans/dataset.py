"""Input tables for the ready-to-run jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.etl import specs
from tallyhouse.etl.cleaning import clean
from tallyhouse.functions.dates import within_days
from tallyhouse.market.quotes import quotes
from tallyhouse.operators.joins import deduplicate_against_history
from tallyhouse.operators.sets import union_with_label, union_distinct
from tallyhouse.scratch import materialize, scratch_dir
from tallyhouse.session import configure
from tallyhouse.sources.csv_files import RestoredDirectory
from tallyhouse.sources.responses import stream_responses
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star.model import Dimension, Star, union_activities

RAW_TABLES = {
    "USERS": "raw_users",
    "DEPOSIT": "raw_deposits",
    "WITHDRAWAL": "raw_withdrawals",
    "EVENT": "raw_events",
}


class Dataset:
    """A directory of Parquet tables, each at ``<name>.parquet``.

    - ``raw_users``, ``raw_deposits``, ``raw_withdrawals``, ``raw_events``: staged rows, each with its arrival
      sequence number (``seq``) and delivery date (``load_date``).
    - ``source_lines``: an archive of source CSV files, one row per line.
    - ``cleaning_specs``: the cleaning rules for each file name.
    - ``partner_lines``, ``partner_specs``: the equivalent tables for office tool exports, with no declared schema.
    - ``stored_members``, ``stored_users``: existing dimension tables from previous loads.
    - ``order_books``: landed responses to order-book requests.
    - ``withdrawal_reviews``: fraud review outcomes for withdrawals.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return Table(self.spark, f"{self.data_dir}/{name}.parquet").read()

    def raw(self, *table_names: str) -> dict[str, DataFrame]:
        """Return the given raw tables (all four by default), keyed by their spec's table name."""
        return {
            name: self.table(RAW_TABLES[name]) for name in table_names or RAW_TABLES
        }

    def raw_activity(self) -> dict[str, DataFrame]:
        return self.raw(*specs.ACTIVITY_TABLES)

    def activities(self, *table_names: str) -> DataFrame:
        """Clean and union the given activity tables (all three by default)."""
        raw_tables = self.raw(*table_names) if table_names else self.raw_activity()
        return union_activities(
            clean(df, specs.STANDARD_SPECS[name]) for name, df in raw_tables.items()
        )

    def transactions(self) -> DataFrame:
        """Return cleaned deposits and withdrawals."""
        return self.activities("DEPOSIT", "WITHDRAWAL")

    def star(
        self,
        table_names: Sequence[str],
        dimensions: Sequence[Dimension],
        with_users: bool = False,
    ) -> Star:
        """Build a star schema from the given activity tables without writing it to the warehouse.

        Dimension member names are extracted before the deduplication shuffle.
        """
        raw_tables = self.raw(*table_names)
        facts_df, pre_dedup_df = (
            union_activities(
                clean(df, specs.STANDARD_SPECS[name], dedup)
                for name, df in raw_tables.items()
            )
            for dedup in (True, False)
        )
        return Star.derive(
            facts_df,
            dimensions,
            self.known_users() if with_users else None,
            names_from=pre_dedup_df,
        )

    def star_of_day(
        self, table_names: Sequence[str], dimensions: Sequence[Dimension], day: date
    ) -> Star:
        """Build a star schema from one day's cleaned activities without writing it to the warehouse.

        The date filter is pushed down to the scan. A row is still a duplicate if its first occurrence is on another
        day, so the day's ids are checked against the full history, reading only ``id`` and ``seq`` and not sorting it.
        """
        raw_tables = self.raw(*table_names)
        day_filter = within_days("event_timestamp", day, day)
        cleaned_tables = {
            name: clean(df.filter(day_filter), specs.STANDARD_SPECS[name], dedup=False)
            for name, df in raw_tables.items()
        }
        candidates_df = materialize(
            union_with_label(cleaned_tables, "table_name"), "day"
        )
        deduped_dfs = (
            deduplicate_against_history(
                candidates_df.filter(f"table_name = '{name}'"), raw_tables[name], "id"
            )
            for name in raw_tables
        )
        return Star.derive(
            union_activities(deduped_dfs),
            dimensions,
            names_from=union_activities([candidates_df]),
        )

    def known_users(self) -> DataFrame:
        """Return the distinct non-null user ids from the stored and raw user tables."""
        user_id_dfs = [
            self.table(name).select("user_id") for name in ("stored_users", "raw_users")
        ]
        return union_distinct(user_id_dfs).filter("user_id IS NOT NULL")

    def responses(self) -> DataFrame:
        return self.table("order_books")

    def response_stream(self) -> DataFrame:
        """Stream the order-book responses directly from the table's files."""
        # File streams require a directory or a glob pattern; this glob also matches a single-file table.
        return stream_responses(
            self.spark,
            f"{self.data_dir}/{{order_books.parquet}}",
            file_format="parquet",
        )

    def quotes(self) -> DataFrame:
        """Return quotes from the valid responses for the watched books."""
        return quotes(self.responses())

    def source_directory(
        self, archive_table: str = "source_lines"
    ) -> RestoredDirectory:
        """Restore the archived CSV files to a new scratch directory."""
        directory = RestoredDirectory(scratch_dir(self.spark, "source"))
        directory.restore(self.table(archive_table))
        return directory

    def warehouse(self, output_dir: str | None) -> Warehouse:
        """Return the warehouse at ``output_dir``, or a new one in a scratch directory."""
        return Warehouse(self.spark, output_dir or scratch_dir(self.spark, "warehouse"))
