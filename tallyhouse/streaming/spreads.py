"""Streaming jobs over order-book responses. Duplicate and late responses are processed like any other."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.market.quotes import WATCHED_BOOKS, alerts, quotes
from tallyhouse.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, STRING, struct
from tallyhouse.sources.responses import quarantine_unreadable
from tallyhouse.sources.spread_files import DAILY_LAYOUT, PartitionLayout, SpreadFiles
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.schedule import Schedule
from tallyhouse.streaming.upsert import UpsertTable

# At one batch per second, the monitor compacts its files every ten minutes.
COMPACTION_INTERVAL_BATCHES = 600

ALERTS_SCHEMA = struct(
    seq=BIGINT,
    threshold=DOUBLE,
    orderbook_timestamp=TIMESTAMP,
    book=STRING,
    bid=DOUBLE,
    ask=DOUBLE,
    spread=DOUBLE,
)
WINDOWS_SCHEMA = struct(
    book=STRING,
    window_start=TIMESTAMP,
    n_quotes=BIGINT,
    min_spread=DOUBLE,
    mean_spread=DOUBLE,
    max_spread=DOUBLE,
    window_day=DATE,
)
LATEST_QUOTES_SCHEMA = struct(
    seq=BIGINT,
    captured_at=TIMESTAMP,
    bid=DOUBLE,
    ask=DOUBLE,
    spread=DOUBLE,
    n_quotes=BIGINT,
    book=STRING,
)


def monitor_spreads(
    responses: DataFrame,
    output_dir: str,
    schedule: Schedule,
    books: Collection[str] = WATCHED_BOOKS,
    layout: PartitionLayout = DAILY_LAYOUT,
    compact_every: int = COMPACTION_INTERVAL_BATCHES,
) -> None:
    """Append a spread record for every quote, partitioned by day or by book and ten-minute window.

    Closed partitions are compacted every ``compact_every`` batches, counted across restarts.
    """
    spark = responses.sparkSession
    spread_files = SpreadFiles(spark, output_dir, layout)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        quarantine_unreadable(batch_df, output_dir, batch_name)
        spread_files.append(quotes(batch_df, books), batch_name)
        if (batch_id + 1) % compact_every == 0:
            spread_files.compact()

    schedule.run(responses.writeStream.foreachBatch(write_batch))


def raise_alerts(
    responses: DataFrame,
    table: Table,
    schedule: Schedule,
    thresholds: Collection[float],
    books: Collection[str] = WATCHED_BOOKS,
) -> None:
    """Append an `ALERTS_SCHEMA` row for each threshold that a quote's spread exceeds."""
    schedule.run(
        alerts(quotes(responses, books), thresholds)
        .writeStream.format("parquet")
        .option("path", table.path)
    )


def maintain_windows(
    responses: DataFrame,
    table: Table,
    schedule: Schedule,
    books: Collection[str] = WATCHED_BOOKS,
) -> None:
    """Upsert one `WINDOWS_SCHEMA` row per book and ten-minute window, sliding every five minutes.

    The table is the only state, so there is no watermark to drop late quotes or delay the last window.
    A batch rewrites only the day partitions that its quotes affect.
    """
    merge_exprs = {
        "n_quotes": "sum(n_quotes)",
        "min_spread": "min(min_spread)",
        "mean_spread": "sum(mean_spread * n_quotes) / sum(n_quotes)",
        "max_spread": "max(max_spread)",
    }
    changes = (
        quotes(responses, books)
        .withColumn(
            "window_start", F.window("captured_at", "10 minutes", "5 minutes").start
        )
        .select(
            "*",
            *named_exprs(
                n_quotes="1",
                min_spread="spread",
                mean_spread="spread",
                max_spread="spread",
            ),
        )
        .withColumn("window_day", utc_date("window_start"))
    )
    UpsertTable(table, WINDOWS_SCHEMA, schedule).follow(
        changes, ["book", "window_start"], merge_exprs
    )


def maintain_latest_quotes(
    responses: DataFrame,
    table: Table,
    schedule: Schedule,
    books: Collection[str] = WATCHED_BOOKS,
) -> None:
    """Upsert one `LATEST_QUOTES_SCHEMA` row per book. A late quote is counted but never replaces a newer one."""
    quote_columns = ("seq", "captured_at", "bid", "ask", "spread")
    latest_exprs = {
        name: f"max_by({name}, struct(captured_at, seq))" for name in quote_columns
    }
    changes = quotes(responses, books).withColumn("n_quotes", F.lit(1))
    UpsertTable(table, LATEST_QUOTES_SCHEMA, schedule).follow(
        changes, ["book"], latest_exprs | {"n_quotes": "sum(n_quotes)"}
    )
