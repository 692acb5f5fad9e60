"""Batch jobs for order-book data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.market import cross_rates, depth, quotes, series
from tallyhouse.plans.dataset import Dataset
from tallyhouse.scratch import scratch_dir
from tallyhouse.sources.responses import land_responses, read_responses
from tallyhouse.sources.spread_files import SpreadFiles

# Default spread alert thresholds to backtest, in percent.
CANDIDATE_THRESHOLDS = (0.1, 0.25, 0.5, 1.0, 2.0, 5.0)


def spread_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily spread files from the stored responses, and return the stored records."""
    landing_dir = scratch_dir(spark, "landing")
    output_dir = output_dir or scratch_dir(spark, "spreads")
    land_responses(Dataset(spark, data_dir).responses(), landing_dir)
    spread_files = SpreadFiles(spark, output_dir)
    spread_files.rebuild(
        quotes.quotes(read_responses(spark, landing_dir)), quotes.WATCHED_BOOKS
    )
    return spread_files.read()


def spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread of every valid response for the watched books."""
    return Dataset(spark, data_dir).quotes()


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid responses per book and day, broken down by failure reason."""
    return quotes.feed_health(Dataset(spark, data_dir).responses())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five seconds in each watched book's quotes."""
    return series.feed_gaps(Dataset(spark, data_dir).responses())


def spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each watched book's spread into one-minute bars."""
    return series.spread_bars(Dataset(spark, data_dir).quotes())


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily time-weighted spread and the share of time the spread was wide."""
    return series.time_weighted_spread(Dataset(spark, data_dir).quotes())


def spread_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contiguous period of wide spreads."""
    return series.alert_episodes(Dataset(spark, data_dir).quotes())


def spread_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose spread is over three standard deviations above the book's trailing one-minute mean."""
    return series.spread_spikes(Dataset(spark, data_dir).quotes())


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the spread per book and month."""
    return series.spread_quantiles(Dataset(spark, data_dir).quotes())


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Collection[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Backtest each candidate threshold to measure the alert volume it would have produced."""
    return series.threshold_backtest(Dataset(spark, data_dir).quotes(), thresholds)


def implied_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BTC/USD cross rate implied by the two watched books at each tick."""
    return cross_rates.implied_rate(Dataset(spark, data_dir).responses())


def cross_rate_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-tick arbitrage gain between the btc_usd book and the rate implied by the two MXN books."""
    return cross_rates.arbitrage(Dataset(spark, data_dir).responses())


def order_book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per price level."""
    return depth.price_levels(Dataset(spark, data_dir).responses())


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-book depth within 0.5% of the mid price."""
    return depth.depth_near_mid(Dataset(spark, data_dir).responses())


def market_buy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fill price of a 100,000 MXN market buy order."""
    return depth.market_buy_cost(Dataset(spark, data_dir).responses())
