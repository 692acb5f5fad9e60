"""Time series metrics for each book's spread, computed from the output of `market.quotes.quotes`.

The book column has low cardinality, so no window here is partitioned by book alone.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    time_bucket_start,
    utc_date,
    utc_month,
)
from tallyhouse.functions.naming import named_exprs
from tallyhouse.market.quotes import WATCHED_BOOKS, quotes, with_thresholds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.moments import trailing_moments
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.quantiles import approx_tail_quantiles
from tallyhouse.operators.rows import filter_allowed_values
from tallyhouse.operators.sets import union_all
from tallyhouse.scratch import materialize

# Spreads above this percentage are considered wide.
WIDE_SPREAD_THRESHOLD = 0.5
# Quotes are expected every second and become stale after this many seconds.
STALE_SECONDS = 5

_TICK_KEY = ["book", "captured_at"]


def spread_bars(quotes_df: DataFrame, seconds: int = 60) -> DataFrame:
    """Compute the open, high, low, close and mean spread per book and clock-aligned bar."""
    return quotes_df.groupBy(
        "book", time_bucket_start("captured_at", seconds).alias("bar_start")
    ).agg(
        *named_exprs(
            n_quotes="count(*)",
            open_spread="min_by(spread, struct(captured_at, seq))",
            high_spread="max(spread)",
            low_spread="min(spread)",
            close_spread="max_by(spread, struct(captured_at, seq))",
            mean_spread="avg(spread)",
        )
    )


def spread_quantiles(quotes_df: DataFrame) -> DataFrame:
    """Estimate the median and tail spread quantiles per book and month, for choosing alert thresholds."""
    with_month = quotes_df.withColumn("capture_month", utc_month("captured_at"))
    return approx_tail_quantiles(
        with_month, ["book", "capture_month"], "spread", count_as="n_quotes"
    )


def threshold_backtest(
    quotes_df: DataFrame, thresholds: Collection[float]
) -> DataFrame:
    """Backtest each threshold per book, returning the alert count and rate, days with alerts and daily maximum."""
    daily_counts = (
        with_thresholds(quotes_df, thresholds)
        .groupBy("book", "threshold", utc_date("captured_at"))
        .agg(*named_exprs(quotes="count(*)", alerts="count_if(spread > threshold)"))
    )
    return daily_counts.groupBy("book", "threshold").agg(
        *named_exprs(
            n_alerts="sum(alerts)",
            alert_share="sum(alerts) / sum(quotes)",
            days_with_alerts="count_if(alerts > 0)",
            most_in_a_day="max(alerts)",
        )
    )


def time_weighted_spread(
    quotes_df: DataFrame,
    wide_threshold: float = WIDE_SPREAD_THRESHOLD,
    stale_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Compute each book's daily spread, weighted by the time to the next quote, capped at ``stale_seconds``."""
    ticks = quotes_df.groupBy(*_TICK_KEY).agg(
        *named_exprs(spread="max_by(spread, seq)")
    )
    with_next = add_running_columns(
        ticks,
        ["book"],
        [F.desc("captured_at")],
        previous={"next_at": F.col("captured_at")},
    )
    duration_expr = f"least(unix_micros(next_at) - unix_micros(captured_at), {stale_seconds * MICROS_PER_SECOND:d})"
    return (
        with_next.withColumns(
            {
                "stood": F.expr(duration_expr),
                "is_wide": F.col("spread") > wide_threshold,
            }
        )
        .groupBy("book", utc_date("captured_at").alias("capture_date"))
        .agg(
            *named_exprs(
                covered_seconds=f"sum(stood) / {MICROS_PER_SECOND}",
                weighted_spread="sum(spread * stood) / sum(stood)",
                wide_share="sum(if(is_wide, stood, 0)) / sum(stood)",
            )
        )
    )


def alert_episodes(
    quotes_df: DataFrame,
    wide_threshold: float = WIDE_SPREAD_THRESHOLD,
    stale_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Group consecutive wide quotes into episodes. An episode ends when the spread narrows or a quote goes stale."""
    runs = aggregate_wide_runs(
        quotes_df, ["book"], F.col("spread") > wide_threshold, stale_seconds
    )
    return runs.select(
        "first_seq", "book", "started_at", "ended_at", "n_quotes", "peak_spread"
    )


def aggregate_wide_runs(
    quotes_df: DataFrame, keys: Sequence[str], is_wide: Column, gap_seconds: int
) -> DataFrame:
    """Aggregate each run from `number_wide_runs` into its first and last quote, quote count and peak spread."""
    return (
        number_wide_runs(quotes_df, keys, is_wide, gap_seconds)
        .groupBy(*keys, "run_no")
        .agg(
            *named_exprs(
                first_seq="min(struct(captured_at, seq)).seq",
                last_seq="max(struct(captured_at, seq)).seq",
                started_at="min(captured_at)",
                ended_at="max(captured_at)",
                n_quotes="count(*)",
                peak_spread="max(spread)",
            )
        )
        .drop("run_no")
    )


def number_wide_runs(
    quotes_df: DataFrame, keys: Sequence[str], is_wide: Column, gap_seconds: int
) -> DataFrame:
    """Return the wide quotes, assigning the same ``run_no`` to consecutive ones at most ``gap_seconds`` apart.

    Both steps use `add_running_columns`, so even a run that lasts for years is distributed across many tasks.
    """
    time_order = ["captured_at", "seq"]
    spreads = quotes_df.select(
        *keys, "captured_at", "seq", "spread", is_wide.alias("wide")
    )
    with_previous = add_running_columns(
        spreads, keys, time_order, previous={"before": F.struct("wide", "captured_at")}
    )
    continues_run = f"before.wide AND captured_at <= before.captured_at + INTERVAL {gap_seconds:d} SECONDS"
    flagged = (
        with_previous.filter("wide")
        .withColumn("run_no", F.expr(f"if({continues_run}, 0, 1)"))
        .drop("wide", "before")
    )
    return add_running_columns(
        flagged, keys, time_order, totals={"run_no": F.col("run_no")}
    )


def spread_spikes(
    quotes_df: DataFrame,
    seconds: int = 60,
    min_baseline: int = 10,
    min_std: float = 1e-6,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return quotes whose spread z-score, relative to the book's preceding ``seconds``, exceeds ``min_z_score``."""
    spreads = materialize(quotes_df.select("seq", *_TICK_KEY, "spread"), "spreads")
    baselines = (
        trailing_moments(spreads, ["book"], "captured_at", "spread", seconds)
        .filter((F.col("n") >= min_baseline) & (F.col("std") > min_std))
        .selectExpr(
            *_TICK_KEY,
            "n AS n_baseline",
            "mean AS baseline_mean",
            "std AS baseline_std",
        )
    )
    return (
        lookup_join(spreads, baselines, _TICK_KEY, spread_by="seq")
        .select(
            "seq", *_TICK_KEY, "spread", "n_baseline", "baseline_mean", "baseline_std"
        )
        .withColumn(
            "z_score", F.expr("try_divide(spread - baseline_mean, baseline_std)")
        )
        .filter(F.col("z_score") > min_z_score)
    )


def feed_gaps(
    responses: DataFrame,
    books: Collection[str] = WATCHED_BOOKS,
    stale_seconds: int = STALE_SECONDS,
) -> DataFrame:
    """Find gaps longer than ``stale_seconds`` between a book's quotes and count the failed responses in each."""
    requests = filter_allowed_values(responses, "book", books).select(*_TICK_KEY)
    ticks = (
        union_all([requests, quotes(responses, books).select(*_TICK_KEY, "spread")])
        .groupBy(*_TICK_KEY)
        .agg(
            *named_exprs(
                n_responses="count_if(spread IS NULL)",
                quoted_at="max(nvl2(spread, captured_at, NULL))",
            )
        )
    )
    return (
        add_running_columns(
            ticks, ["book"], ["captured_at"], previous={"gap_start": F.col("quoted_at")}
        )
        .groupBy("book", "gap_start")
        .agg(
            *named_exprs(
                gap_end="max(quoted_at)",
                n_failed="sum(if(quoted_at IS NULL, n_responses, 0))",
            )
        )
        .withColumn(
            "gap_seconds",
            F.expr(
                f"(unix_micros(gap_end) - unix_micros(gap_start)) / {MICROS_PER_SECOND}"
            ),
        )
        .filter(f"gap_seconds > {stale_seconds:d}")
        .select("book", "gap_start", "gap_end", "gap_seconds", "n_failed")
    )
