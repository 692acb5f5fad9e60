"""Streaming jobs for raw activity data. ``streams`` maps ``DEPOSIT``, ``WITHDRAWAL`` or ``EVENT`` to its stream.

Rows are cleaned with the same rules as in batch jobs and deduplicated by id, no matter how late a duplicate arrives.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.etl import specs
from tallyhouse.etl.cleaning import clean, rejection_reason
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.sets import union_all, union_with_label
from tallyhouse.reports.risk import (
    LOGIN_SPAN_SECONDS,
    login_spans,
    flag_recent_login,
    prefilter_by_users,
)
from tallyhouse.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    DATE,
    TIMESTAMP,
    INT,
    STRING,
    TOTAL,
    struct,
)
from tallyhouse.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star.loading import load_activities
from tallyhouse.star.model import union_activities
from tallyhouse.streaming.first_copies import for_each_deduplicated_batch
from tallyhouse.streaming.layers import LayeredTable
from tallyhouse.streaming.schedule import Schedule
from tallyhouse.streaming.upsert import UpsertTable

LAST_LOGINS_SCHEMA = struct(
    user_id=STRING, last_login=TIMESTAMP, login_type=STRING, n_logins=BIGINT, seq=BIGINT
)
DEPOSIT_TOTALS_SCHEMA = struct(
    event_date=DATE,
    currency_name=STRING,
    n_deposits=BIGINT,
    total_amount=TOTAL,
    event_year=INT,
)
_WITHDRAWAL_COLUMN_TYPES = {
    "id": BIGINT,
    "user_id": STRING,
    "event_timestamp": TIMESTAMP,
    "amount": AMOUNT,
    "currency": STRING,
    "interface": STRING,
}
_FLAGS_SCHEMA = struct(**_WITHDRAWAL_COLUMN_TYPES, day=DATE, logged_in=BOOLEAN)
_LOGIN_SPANS_SCHEMA = struct(
    user_id=STRING, hour=BIGINT, day=DATE, first_login=TIMESTAMP, last_login=TIMESTAMP
)


def for_each_clean_batch(
    streams: Mapping[str, DataFrame],
    handler: Callable[[dict[str, DataFrame], int], None],
    schedule: Schedule,
) -> None:
    """Run the streams as one query, calling ``handler`` with each micro-batch's cleaned tables and batch id.

    Each batch is stored partitioned by table and without invalid rows, so reading a table scans only its valid rows.
    """

    def clean_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        tables = {}
        for name, stream in streams.items():
            df = deduplicated_df.filter(f"table_name = '{name}'").select(
                *stream.columns
            )
            tables[name] = clean(df, specs.STANDARD_SPECS[name], dedup=False)
        handler(tables, batch_id)

    prepared_streams = {
        name: _nullify_invalid_rows(stream, specs.STANDARD_SPECS[name])
        for name, stream in streams.items()
    }
    rejection_reasons = [
        F.when(
            F.col("table_name") == name,
            rejection_reason(df, specs.STANDARD_SPECS[name]),
        )
        for name, df in prepared_streams.items()
    ]
    for_each_deduplicated_batch(
        union_with_label(prepared_streams, "table_name"),
        ["table_name", "id"],
        clean_batch,
        schedule,
        condition=F.isnull(F.coalesce(*rejection_reasons)),
        partition_by=["table_name"],
    )


def _nullify_invalid_rows(df: DataFrame, spec: specs.Spec) -> DataFrame:
    """Null out all but ``id`` and ``seq`` in invalid rows, which are only needed to suppress later duplicates."""
    is_valid = F.isnull(rejection_reason(df, spec))
    return df.withColumns(
        {
            name: F.when(is_valid, F.col(name))
            for name in df.columns
            if name not in ("id", "seq")
        }
    )


def stream_to_star(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    schedule: Schedule,
    feed: str = "stream",
) -> None:
    """Load each micro-batch into the star schema with the load id ``<feed>-<batch id>``.

    Batch ids restart with a new checkpoint, so a new checkpoint requires a new ``feed`` name.
    """

    def load_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        load_activities(
            warehouse, union_activities(batch.values()), f"{feed}-{batch_id}"
        )

    for_each_clean_batch(streams, load_batch, schedule)


def get_last_logins_table(table: Table) -> LayeredTable:
    """Return the table of `LAST_LOGINS_SCHEMA` rows written by `maintain_last_logins`."""
    latest_exprs = {
        name: f"max_by({name}, struct(last_login, seq))"
        for name in ("last_login", "login_type", "seq")
    }
    return LayeredTable(
        table.spark,
        table.path,
        LAST_LOGINS_SCHEMA,
        latest_exprs | {"n_logins": "sum(n_logins)"},
    )


def maintain_last_logins(events: DataFrame, table: Table, schedule: Schedule) -> None:
    """Upsert each user's last login and login count. Late logins are counted but never overwrite a newer one."""

    def upsert_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        logins = batch["EVENT"].dropna(subset=["user_id", "event_timestamp"])
        get_last_logins_table(table).apply(
            batch_id,
            logins.select(
                "*", *named_exprs(last_login="event_timestamp", n_logins="1")
            ),
        )

    for_each_clean_batch({"EVENT": events}, upsert_batch, schedule)


def maintain_deposit_totals(
    deposits: DataFrame, table: Table, schedule: Schedule
) -> None:
    """Upsert one `DEPOSIT_TOTALS_SCHEMA` row per day and currency. Late deposits count toward their event date."""
    target = UpsertTable(table, DEPOSIT_TOTALS_SCHEMA, schedule)
    merge_exprs = {"n_deposits": "sum(n_deposits)", "total_amount": "sum(total_amount)"}

    def upsert_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        dated_deposits = batch["DEPOSIT"].withColumn(
            "event_date", utc_date("event_timestamp")
        )
        updates = dated_deposits.select(
            "event_date",
            *named_exprs(
                currency_name="currency",
                n_deposits="1",
                total_amount="amount",
                event_year="year(event_date)",
            ),
        )
        target.upsert(batch_id, updates, ["event_date", "currency_name"], merge_exprs)

    for_each_clean_batch({"DEPOSIT": deposits}, upsert_batch, schedule)


def read_flagged_withdrawals(table: Table, days: list[date] | None = None) -> DataFrame:
    """Read the withdrawals currently flagged by `flag_withdrawals_without_login`, optionally limited to ``days``."""
    return (
        _get_flags_table(table)
        .read(days)
        .filter("NOT logged_in")
        .select(*_WITHDRAWAL_COLUMN_TYPES)
    )


def flag_withdrawals_without_login(
    withdrawals: DataFrame, events: DataFrame, table: Table, schedule: Schedule
) -> None:
    """Flag withdrawals whose user had no login in the preceding hour. Read them with `read_flagged_withdrawals`.

    A login clears a flag no matter how late it arrives, which a watermarked stream-stream join cannot do. Instead,
    each batch stores its logins aggregated by hour, and a single lookup checks both new withdrawals and existing flags
    that the new logins may clear. Existing flags and logins are read only for the days relevant to the batch,
    and only newly raised or cleared flags are written.
    """
    spark = table.spark
    flags_table = _get_flags_table(table)
    merge_exprs = {"first_login": "min(first_login)", "last_login": "max(last_login)"}
    spans_table = LayeredTable(
        spark,
        f"{schedule.checkpoint_dir}/login_spans",
        _LOGIN_SPANS_SCHEMA,
        merge_exprs,
        day_column="day",
    )

    def update_flags(batch: dict[str, DataFrame], batch_id: int) -> None:
        with short_lived_scratch(spark):
            new_spans, login_days = _materialize_with_days(
                login_spans(batch["EVENT"]).withColumn("day", utc_date("last_login")),
                "spans",
                _collect_affected_days("last_login", LOGIN_SPAN_SECONDS),
            )
            existing_flags = prefilter_by_users(
                read_flagged_withdrawals(table, login_days), new_spans
            )
            candidates, withdrawal_days = _materialize_with_days(
                union_with_label(
                    {
                        "new": batch["WITHDRAWAL"].select(*_WITHDRAWAL_COLUMN_TYPES),
                        "flagged": existing_flags,
                    },
                    "origin",
                ),
                "withdrawals",
                _collect_affected_days(
                    "if(origin = 'new', event_timestamp, NULL)", -LOGIN_SPAN_SECONDS
                ),
            )
            checked_withdrawals = flag_recent_login(
                candidates,
                union_all([new_spans, spans_table.read_unfolded(withdrawal_days)]),
            )
            flag_updates = checked_withdrawals.filter(
                "if(origin = 'new', NOT logged_in, logged_in)"
            )
            spans_table.apply(batch_id, new_spans, is_folded=True)
            flags_table.apply(
                batch_id,
                flag_updates.withColumn("day", utc_date("event_timestamp")),
                is_folded=True,
            )

    for_each_clean_batch(
        {"WITHDRAWAL": withdrawals, "EVENT": events}, update_flags, schedule
    )


def _get_flags_table(table: Table) -> LayeredTable:
    return LayeredTable(
        table.spark,
        table.path,
        _FLAGS_SCHEMA,
        {"logged_in": "bool_or(logged_in)"},
        day_column="day",
    )


def _collect_affected_days(timestamp_expr: str, offset_seconds: int) -> Column:
    """Build an aggregate of the timestamps' distinct UTC dates, both before and after adding ``offset_seconds``."""
    shifted_expr = f"{timestamp_expr} + INTERVAL '{offset_seconds:d}' SECOND"
    return F.array_union(
        F.collect_set(utc_date(timestamp_expr)), F.collect_set(utc_date(shifted_expr))
    )


def _materialize_with_days(
    df: DataFrame, label: str, days_agg: Column
) -> tuple[DataFrame, list[date]]:
    """Materialize ``df`` and collect ``days_agg`` as an observed metric during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, days_agg.alias("days")), label
    )
    return materialized_df, observation.get["days"]
