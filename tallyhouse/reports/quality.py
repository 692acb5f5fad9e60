"""Data quality reports. ``raw_tables`` maps table names such as ``DEPOSIT`` to their raw DataFrames."""

from collections.abc import Mapping
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse import schemas
from tallyhouse.etl.cleaning import rejection_reason
from tallyhouse.etl.specs import STANDARD_SPECS
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import deduplicate
from tallyhouse.operators.sets import find_exclusive_rows, union_all, union_with_label
from tallyhouse.scratch import materialize
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.model import CURRENCY, TX_STATUS, unpivot_category_names

_ID_COLUMNS = ["table_name", "id"]
_AGGREGATE_PUSHDOWN_SETTING = "spark.sql.parquet.aggregatePushdown"
_FLAT_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def union_with_rejection_reasons(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw activity tables, adding ``table_name`` and ``flaw``, the row-level rejection reason if any."""
    validated = {
        name: df.withColumn("flaw", rejection_reason(df, STANDARD_SPECS[name]))
        for name, df in raw_tables.items()
    }
    return union_with_label(validated, "table_name")


def rejected_rows(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every row that cleaning rejects, with its ``reason`` and, for duplicate ids, ``first_seq``."""
    join_keys = ["table_name", "has_id", "id_or_zero"]
    df = union_with_rejection_reasons(raw_tables).selectExpr(
        "*", "id IS NOT NULL AS has_id", "nvl(id, 0) AS id_or_zero"
    )
    duplicate_ids = (
        df.groupBy(*join_keys)
        .agg(*named_exprs(first_seq="min(seq)", copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        lookup_join(
            df,
            materialize(duplicate_ids, "repeats"),
            join_keys,
            spread_by="seq",
            how="left",
            matches="copies",
        )
        .withColumn("first_seq", F.expr("nullif(first_seq, seq)"))
        .withColumn("reason", F.expr("nvl2(first_seq, 'duplicate_id', flaw)"))
        .filter("reason IS NOT NULL")
        .drop("has_id", "id_or_zero", "copies", "flaw")
    )


def conflicting_ids(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids with conflicting versions, flagging those where deduplication keeps an invalid row over a valid one."""
    df = union_with_rejection_reasons(raw_tables).filter("id IS NOT NULL")
    content_columns = [name for name in df.columns if name not in ("seq", "load_date")]
    versions = df.groupBy(*content_columns).agg(
        *named_exprs(copies="count(*)", seq="min(seq)")
    )
    return (
        versions.groupBy(*_ID_COLUMNS)
        .agg(
            *named_exprs(
                n_copies="sum(copies)",
                n_versions="count(*)",
                first_seq="min(seq)",
                hides_valid="min_by(flaw IS NOT NULL, seq) AND bool_or(flaw IS NULL)",
            )
        )
        .filter("n_versions > 1")
    )


def amount_reconciliation(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Break down the raw total per table and currency into duplicate, negative, incomplete and clean amounts.

    The duplicate amount is the raw total minus the deduplicated total, which avoids a row-level join on id.
    """
    df = union_with_rejection_reasons(raw_tables).selectExpr(
        *_ID_COLUMNS, "seq", "currency", "nvl(amount, 0) AS amount", "flaw"
    )
    combined = union_with_label(
        {"raw": df, "first": deduplicate(df, _ID_COLUMNS)}, "part"
    )
    return combined.groupBy("table_name", "currency").agg(
        *named_exprs(
            n_raw="count_if(part = 'raw')",
            n_clean="count_if(part = 'first' AND flaw IS NULL)",
            raw_amount="sum(if(part = 'raw', amount, 0))",
            duplicate_amount="sum(if(part = 'raw', amount, -amount))",
            negative_amount="sum(if(part = 'first' AND flaw = 'negative_amount', amount, 0))",
            incomplete_amount="sum(if(part = 'first' AND flaw = 'missing_value', amount, 0))",
            clean_amount="sum(if(part = 'first' AND flaw IS NULL, amount, 0))",
        )
    )


def late_arrivals(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report late-arriving rows, affected event dates and maximum lag per table and load date, after deduplication."""
    counts_by_lag = (
        deduplicate(
            union_with_label(raw_tables, "table_name").select(
                *_ID_COLUMNS, "seq", "load_date", "event_timestamp"
            ),
            _ID_COLUMNS,
        )
        .groupBy(
            "table_name",
            "load_date",
            F.datediff("load_date", utc_date("event_timestamp")).alias("lag"),
        )
        .agg(*named_exprs(rows="count(*)"))
    )
    return counts_by_lag.groupBy("table_name", "load_date").agg(
        *named_exprs(
            n_rows="sum(rows)",
            n_late="sum(if(lag > 0, rows, 0))",
            n_days_reopened="count_if(lag > 0)",
            max_lag_days="max(lag)",
        )
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and null values in each table."""

    def count_rows_and_nulls(df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"count(*) - count({quoted(name)})" for name in df.columns
        )
        return df.agg(*named_exprs(n_rows="count(*)", n_nulls=null_count_expr))

    sizes = union_with_label(
        {name: count_rows_and_nulls(df) for name, df in tables.items()}, "table_name"
    )
    return sizes.select("table_name", "n_rows", "n_nulls")


def clean_table_sizes(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute `table_sizes` for unfiltered clean warehouse tables, using Parquet footer statistics where possible.

    Falls back to a full scan if a column is nested, since Spark would miscount it from the footer, or if a footer
    lacks a count, which can happen with strings of several kilobytes.
    """
    if not all(
        isinstance(field.dataType, _FLAT_TYPES)
        for df in tables.values()
        for field in df.schema
    ):
        return table_sizes(tables)
    # Aggregate pushdown requires the V2 Parquet reader. Use a separate session to leave the caller's config unchanged.
    pushdown_warehouse = Warehouse(warehouse.spark.newSession(), warehouse.root)
    pushdown_warehouse.spark.conf.set("spark.sql.sources.useV1SourceList", "")
    pushdown_warehouse.spark.conf.set(_AGGREGATE_PUSHDOWN_SETTING, "true")
    sizes = table_sizes(
        {
            name: pushdown_warehouse.clean(name).read(df.schema)
            for name, df in tables.items()
        }
    )
    try:
        # Pushed-down counts are null for an empty table.
        counts = [
            (name, n_rows or 0, n_nulls or 0)
            for name, n_rows, n_nulls in sizes.collect()
        ]
    except Py4JJavaError as error:
        if _AGGREGATE_PUSHDOWN_SETTING not in str(error):
            raise
        return table_sizes(tables)
    return create_local_dataframe(warehouse.spark, counts, sizes.schema)


def column_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts per column, scanning each table once."""
    unpivoted, zero_rows = {}, []
    for table_name, df in raw_tables.items():
        schema = schemas.BY_TABLE[table_name]
        lossless_exprs = {
            c.name: (
                f"unix_micros({c.name})" if c.dataType == schemas.TIMESTAMP else c.name
            )
            for c in schema
        }
        as_strings = df.selectExpr(
            *(f"string({expr}) AS {name}" for name, expr in lossless_exprs.items())
        )
        unpivoted[table_name] = as_strings.unpivot([], None, "column_name", "value")
        zero_rows += [(table_name, name, 0) for name in schema.names]
    value_counts = (
        union_with_label(unpivoted, "table_name")
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    # Add a zero count for each column so that empty tables still appear in the result.
    zero_counts = create_local_dataframe(
        value_counts.sparkSession, zero_rows, value_counts.drop("value").schema
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            *named_exprs(
                n_rows="sum(count)",
                n_nulls="sum(nvl2(value, 0, count))",
                n_distinct="count(value)",
                top_count="max(nvl2(value, count, 0))",
            )
        )
    )


def orphan_users(activities: DataFrame, known_users: DataFrame) -> DataFrame:
    """Return users who have activity but no record in ``known_users``."""
    return (
        activities.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                n_activities="count(*)",
                first_activity="min(event_timestamp)",
                last_activity="max(event_timestamp)",
            )
        )
        .join(known_users, "user_id", "left_anti")
    )


def orphan_repairs(activities: DataFrame, known_users: DataFrame) -> DataFrame:
    """Return orphan ids that match exactly one known id, ``known_user_id``, after trimming and lowercasing."""
    normalized_id = F.lower(F.trim("user_id"))
    candidates = (
        known_users.groupBy(normalized_id.alias("plain_id"))
        .agg(*named_exprs(known_user_id="min(user_id)", spellings="count(*)"))
        .filter("spellings = 1")
    )
    orphans = orphan_users(activities, known_users).withColumn(
        "plain_id", normalized_id
    )
    return orphans.join(candidates, "plain_id").select(
        "user_id", "known_user_id", "n_activities"
    )


def daily_volumes(
    activities: DataFrame, as_of: date | None = None, lookback_weeks: int = 8
) -> DataFrame:
    """Compare daily counts per activity type with ``usual``, the same-weekday average of the prior ``lookback_weeks``.

    A ``ratio`` far below 1 suggests a missing load, so days with no activity are included. All types share one date
    spine, ending at ``as_of`` (default: the last activity date), so a stalled feed shows up as zero counts.
    """
    counts = activities.groupBy(
        "event_name", utc_date("event_timestamp").alias("event_date")
    ).count()
    counts = materialize(counts, "volumes")
    start, end = counts.agg(F.min("event_date"), F.max("event_date")).first()
    start, end = (F.lit(day).cast("date") for day in (start, as_of or end))
    date_ranges = (
        counts.select("event_name")
        .distinct()
        .withColumn("days", F.when(start <= end, F.sequence(start, end)))
    )
    weekday_window = Window.partitionBy(
        "event_name", F.dayofweek("event_date")
    ).orderBy("event_date")
    return (
        date_ranges.selectExpr("event_name", "explode(days) AS event_date")
        .join(counts, ["event_name", "event_date"], "left")
        .selectExpr("event_name", "event_date", "nvl(count, 0) AS n_rows")
        .withColumn(
            "usual",
            F.avg("n_rows").over(weekday_window.rowsBetween(-lookback_weeks, -1)),
        )
        .withColumn("ratio", F.try_divide("n_rows", "usual"))
    )


def unresolved_names(activities: DataFrame, members: DataFrame) -> DataFrame:
    """Return category names that have no surrogate key in ``members``, with their row count and first timestamp."""
    return (
        unpivot_category_names(activities, keep=["event_timestamp"])
        .groupBy("dim_name", "member_name")
        .agg(*named_exprs(n_rows="count(*)", first_seen="min(event_timestamp)"))
        .join(members, ["dim_name", "member_name"], "left_anti")
    )


def name_variants(activities: DataFrame) -> DataFrame:
    """Return category names that match a more frequent spelling, ``usual_name``, after trimming and lowercasing."""
    variant_window = Window.partitionBy(
        "dim_name", F.lower(F.trim("member_name"))
    ).orderBy(F.desc("n_rows"), "member_name")
    return (
        unpivot_category_names(activities)
        .groupBy("dim_name", "member_name")
        .agg(*named_exprs(n_rows="count(*)"))
        .select(
            "dim_name",
            "member_name",
            F.first("member_name").over(variant_window).alias("usual_name"),
            "n_rows",
        )
        .filter("member_name != usual_name")
    )


def one_sided_members(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return the currencies and statuses that occur only in deposits or only in withdrawals."""
    tables = {"deposit": deposits, "withdrawal": withdrawals}
    members_by_table = {
        name: unpivot_category_names(df, [CURRENCY, TX_STATUS])
        for name, df in tables.items()
    }
    return find_exclusive_rows(members_by_table, "only_in")
