"""Machine learning jobs for segmentation, scoring and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, failures, forecast, segments, unusual
from tallyhouse.plans.dataset import Dataset

# Default cutoff dates. Models train on data before the cutoff and score data on or after it.
SCORING_START = date(2021, 6, 1)
CHURN_DAY = date(2021, 9, 1)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their login, deposit and withdrawal counts."""
    return segments.user_segments(Dataset(spark, data_dir).activities())


def withdrawal_failure_model(
    spark: SparkSession, data_dir: str, first_day: date = SCORING_START
) -> DataFrame:
    """Predict the failure probability of settled withdrawals from ``first_day`` on, training on earlier ones."""
    return failures.score_withdrawals(
        Dataset(spark, data_dir).activities("WITHDRAWAL"), first_day
    )


def churn_model(spark: SparkSession, data_dir: str, day: date = CHURN_DAY) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the 90 days starting on ``day``."""
    return churn.churn_scores(Dataset(spark, data_dir).activities(), day)


def spread_forecast(
    spark: SparkSession, data_dir: str, first_day: date = SCORING_START
) -> DataFrame:
    """Forecast each spread from ``first_day`` on, using the preceding quotes."""
    return forecast.forecast_spreads(Dataset(spark, data_dir).quotes(), first_day)


def unusual_withdrawal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all withdrawals by how anomalous they are for their user, as a review queue for fraud analysts."""
    return unusual.unusual_withdrawals(Dataset(spark, data_dir).activities())


def fraud_by_score_band(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Report confirmed fraud per withdrawal anomaly score band, to help choose a review cutoff."""
    reviews_df = Dataset(spark, data_dir).table("withdrawal_reviews")
    return unusual.fraud_by_band(
        unusual_withdrawal_scores(spark, data_dir), reviews_df, n_bands
    )
