"""Incrementally maintain alert episodes from quotes that may arrive out of order.

A late quote can start, extend, merge or split episodes, so the full quote history is stored by day. Each batch
recomputes only the affected days, as *segments*: episodes split at midnight. An interior segment is a complete episode.
A segment that opens or closes a day may continue across midnight. Such episodes share one partition and store their
segments in ``pieces``, so they can be merged again without reading other days' quotes, regardless of their duration.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.market.quotes import WATCHED_BOOKS, quotes, with_thresholds
from tallyhouse.market.series import STALE_SECONDS, aggregate_wide_runs
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TIMESTAMP, STRING, struct
from tallyhouse.scratch import materialize, short_lived_scratch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.layers import LayeredTable
from tallyhouse.streaming.schedule import Schedule
from tallyhouse.streaming.upsert import UpsertTable

DAY_BOUNDARY_PARTITION = "day_edges"
_MEASURE_TYPES = {
    "first_seq": BIGINT,
    "started_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
    "n_quotes": BIGINT,
    "peak_spread": DOUBLE,
}
_SEGMENT_SCHEMA = struct(
    day=DATE, opens_day=BOOLEAN, closes_day=BOOLEAN, **_MEASURE_TYPES
)
EPISODES_SCHEMA = struct(
    threshold=DOUBLE,
    book=STRING,
    **_MEASURE_TYPES,
    is_open=BOOLEAN,
    pieces=ArrayType(_SEGMENT_SCHEMA),
    part=STRING,
)
_QUOTES_SCHEMA = struct(
    seq=BIGINT, book=STRING, captured_at=TIMESTAMP, spread=DOUBLE, day=DATE
)


def maintain_episodes(
    responses: DataFrame,
    table: Table,
    schedule: Schedule,
    thresholds: Collection[float],
    gap_seconds: int = STALE_SECONDS,
    books: Collection[str] = WATCHED_BOOKS,
) -> None:
    """Maintain one `EPISODES_SCHEMA` row per threshold and run of quotes whose spread exceeds it.

    Gaps within a run are at most ``gap_seconds``. An episode ``is_open`` while it contains its book's latest quote.
    """
    if not 0 <= gap_seconds < 86_400:
        raise ValueError("The gap must be shorter than a day")
    spark = table.spark
    target = UpsertTable(table, EPISODES_SCHEMA, schedule)
    quote_history = LayeredTable(
        spark, f"{schedule.checkpoint_dir}/quotes", _QUOTES_SCHEMA, day_column="day"
    )
    last_days = LayeredTable(
        spark,
        f"{schedule.checkpoint_dir}/last_days",
        struct(book=STRING, last_day=DATE),
        {"last_day": "max(last_day)"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            new_quotes = materialize(batch_df, "arrived")
            affected_days = new_quotes.agg(F.collect_set("day")).first()[0]
            if not affected_days:
                return
            quote_history.apply(batch_id, new_quotes)
            last_days.apply(batch_id, new_quotes.withColumnRenamed("day", "last_day"))

            def recompute_episodes(existing_episodes: DataFrame) -> DataFrame:
                segments = _build_daily_segments(
                    quote_history.read(affected_days), thresholds, gap_seconds
                )
                return _merge_segments(
                    segments,
                    existing_episodes,
                    affected_days,
                    last_days.read(),
                    gap_seconds,
                )

            target.rewrite(
                batch_id,
                [DAY_BOUNDARY_PARTITION, *map(str, affected_days)],
                recompute_episodes,
            )

    dated_quotes = quotes(responses, books).withColumn("day", utc_date("captured_at"))
    schedule.run(dated_quotes.writeStream.foreachBatch(process_batch))


def _build_daily_segments(
    day_quotes: DataFrame, thresholds: Collection[float], gap_seconds: int
) -> DataFrame:
    sort_key = "struct(captured_at, seq)"
    day_bounds = day_quotes.groupBy("book", "day").agg(
        *named_exprs(opening=f"min({sort_key}).seq", closing=f"max({sort_key}).seq")
    )
    exceeds_threshold = F.expr("spread > threshold")
    runs = aggregate_wide_runs(
        with_thresholds(day_quotes, thresholds),
        ["threshold", "book", "day"],
        exceeds_threshold,
        gap_seconds,
    )
    runs_with_bounds = runs.join(
        broadcast_if_small(materialize(day_bounds, "edges")), ["book", "day"]
    )
    boundary_flags = named_exprs(
        opens_day="first_seq = opening", closes_day="last_seq = closing"
    )
    return materialize(runs_with_bounds.select("*", *boundary_flags), "pieces")


def _merge_segments(
    segments: DataFrame,
    existing_episodes: DataFrame,
    days: list[date],
    last_days: DataFrame,
    gap_seconds: int,
) -> DataFrame:
    """Rebuild the partitions for ``days`` and `DAY_BOUNDARY_PARTITION`, which has at most two segments per day."""
    interior_episodes = segments.filter("NOT opens_day AND NOT closes_day").select(
        "*", *named_exprs(is_open="false", part="string(day)")
    )
    unchanged_segments = existing_episodes.selectExpr(
        "threshold", "book", "inline(pieces)"
    ).filter(~F.col("day").isin(days))
    window = Window.partitionBy("threshold", "book").orderBy("started_at", "first_seq")
    merge_cutoff = F.lag(
        F.expr(f"if(closes_day, ended_at + INTERVAL {gap_seconds:d} SECONDS, NULL)")
    ).over(window)
    boundary_episodes = (
        union_all([unchanged_segments, segments.filter("opens_day OR closes_day")])
        .withColumn(
            "goes_on", F.col("opens_day") & (F.col("started_at") <= merge_cutoff)
        )
        .withColumn("episode", F.expr("count_if(goes_on IS NOT TRUE)").over(window))
        .join(last_days, "book")
        .groupBy("threshold", "book", "episode")
        .agg(
            *named_exprs(
                first_seq="min_by(first_seq, day)",
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                n_quotes="sum(n_quotes)",
                peak_spread="max(peak_spread)",
                is_open="bool_or(closes_day AND day = last_day)",
                pieces=f"collect_list(struct({', '.join(_SEGMENT_SCHEMA.names)}))",
            )
        )
    )
    return union_all(
        [
            interior_episodes,
            boundary_episodes.withColumn("part", F.lit(DAY_BOUNDARY_PARTITION)),
        ]
    )
