"""User engagement jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.dataset import Dataset
from tallyhouse.reports import engagement


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for deposits, withdrawals, logins, users and currencies."""
    return engagement.daily_kpis(Dataset(spark, data_dir).activities())


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity summary row per known user."""
    dataset = Dataset(spark, data_dir)
    return engagement.user_summary(dataset.activities(), dataset.known_users())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transacting users per day and over trailing 7-day and 30-day windows."""
    return engagement.rolling_active_users(Dataset(spark, data_dir).transactions())


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of transacting users, and use them to estimate daily, monthly and yearly active users."""
    dataset = Dataset(spark, data_dir)
    table = dataset.warehouse(output_dir).report("DAILY_USER_SKETCHES")
    return engagement.active_users_from_sketches(
        table.replace(engagement.daily_user_sketches(dataset.transactions()))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each monthly first-deposit cohort who transact in later months."""
    return engagement.cohort_retention(Dataset(spark, data_dir).transactions())


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's progress through the login, deposit and withdrawal funnel."""
    return engagement.activation_funnel(Dataset(spark, data_dir).activities())


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activities, splitting on inactivity gaps of more than 30 minutes."""
    return engagement.activity_sessions(Dataset(spark, data_dir).activities())


def login_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly shares of standard, two-factor and API logins."""
    return engagement.login_type_mix(Dataset(spark, data_dir).activities("EVENT"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts, usually automated, with more than 0.5% of all logins."""
    return engagement.heavy_login_users(Dataset(spark, data_dir).activities("EVENT"))
