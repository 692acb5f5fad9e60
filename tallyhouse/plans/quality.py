"""Data quality jobs: source profiling, rejected rows and consistency checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.dataset import Dataset
from tallyhouse.reports import quality


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, cardinality and skew."""
    return quality.column_profile(Dataset(spark, data_dir).raw())


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the activity rows dropped during cleaning, and return each with its rejection reason."""
    dataset = Dataset(spark, data_dir)
    rejected_df = (
        dataset.warehouse(output_dir)
        .quarantine("ACTIVITY_ROWS")
        .replace(quality.rejected_rows(dataset.raw_activity()))
    )
    return rejected_df.select("table_name", "seq", "id", "reason", "first_seq")


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids whose records have conflicting values."""
    return quality.conflicting_ids(Dataset(spark, data_dir).raw_activity())


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw amounts per currency, broken down by cleaning outcome."""
    return quality.amount_reconciliation(
        Dataset(spark, data_dir).raw("DEPOSIT", "WITHDRAWAL")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of the rows in each load."""
    return quality.late_arrivals(Dataset(spark, data_dir).raw_activity())


def orphan_activity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have activity but no account record."""
    dataset = Dataset(spark, data_dir)
    return quality.orphan_users(dataset.activities(), dataset.known_users())


def orphan_user_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupted user ids that match an account unambiguously, with the activity a repair would recover."""
    dataset = Dataset(spark, data_dir)
    return quality.orphan_repairs(dataset.activities(), dataset.known_users())


def daily_volume_check(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare daily deposit, withdrawal and login volumes with their day-of-week baseline to detect missing loads."""
    return quality.daily_volumes(Dataset(spark, data_dir).activities(), as_of)


def unresolved_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names that need new surrogate keys for the next fact load."""
    dataset = Dataset(spark, data_dir)
    return quality.unresolved_names(
        dataset.activities(), dataset.table("stored_members")
    )


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt category names to their canonical spelling, as suggested rules for ``replace_values``."""
    return quality.name_variants(Dataset(spark, data_dir).activities())


def one_sided_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies and statuses that occur only in deposits or only in withdrawals."""
    dataset = Dataset(spark, data_dir)
    return quality.one_sided_members(
        dataset.activities("DEPOSIT"), dataset.activities("WITHDRAWAL")
    )
