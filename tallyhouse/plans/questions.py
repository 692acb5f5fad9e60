"""Business queries, each run against a star schema built from only the raw tables it needs.

To query a loaded warehouse, pass ``Star.read(warehouse)`` to the functions in `tallyhouse.star.questions`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.etl.specs import ACTIVITY_TABLES
from tallyhouse.plans.dataset import Dataset
from tallyhouse.star import questions
from tallyhouse.star.model import CURRENCY, EVENT_NAME, Star

# Default date parameters for the queries.
ACTIVITY_DAY = date(2020, 2, 10)
CURRENCY_DAY = date(2020, 10, 12)
HISTORY_END = date(2021, 10, 12)
LOGINS_FROM = date(2020, 1, 1)
LOGINS_TO = date(2020, 12, 31)


def active_users_on_day(
    spark: SparkSession, data_dir: str, day: date = ACTIVITY_DAY
) -> DataFrame:
    """Count the users who made a deposit or a withdrawal on ``day``."""
    star = Dataset(spark, data_dir).star_of_day(
        ["DEPOSIT", "WITHDRAWAL"], [EVENT_NAME], day
    )
    return questions.active_users_on_day(star, day)


def users_without_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known users who have never made a deposit."""
    return questions.users_without_deposit(
        Dataset(spark, data_dir).star(["DEPOSIT"], [EVENT_NAME], with_users=True)
    )


def frequent_depositors(
    spark: SparkSession, data_dir: str, day: date = HISTORY_END, more_than: int = 5
) -> DataFrame:
    """Return the users whose deposit count exceeds ``more_than`` by the end of ``day``."""
    return questions.frequent_depositors(
        _build_event_star(spark, data_dir, "DEPOSIT"), day, more_than
    )


def frequent_actors(
    spark: SparkSession, data_dir: str, day: date = HISTORY_END, more_than: int = 5
) -> DataFrame:
    """Return the users whose count of deposits, withdrawals and logins exceeds ``more_than`` by the end of ``day``."""
    return questions.frequent_actors(
        _build_event_star(spark, data_dir, *ACTIVITY_TABLES), day, more_than
    )


def last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login time."""
    return questions.last_login(_build_event_star(spark, data_dir, "EVENT"))


def logins_between(
    spark: SparkSession,
    data_dir: str,
    first: date = LOGINS_FROM,
    last: date = LOGINS_TO,
) -> DataFrame:
    """Count each user's logins from ``first`` through ``last``."""
    return questions.logins_between(
        _build_event_star(spark, data_dir, "EVENT"), first, last
    )


def deposit_currency_count(
    spark: SparkSession, data_dir: str, day: date = CURRENCY_DAY
) -> DataFrame:
    """Count the distinct currencies deposited on ``day``."""
    return questions.currency_count_on_day(
        _build_currency_star(spark, data_dir, "DEPOSIT", day), "deposit", day
    )


def deposit_currencies(
    spark: SparkSession, data_dir: str, day: date = CURRENCY_DAY
) -> DataFrame:
    """Return the currencies deposited on ``day``."""
    return questions.currencies_on_day(
        _build_currency_star(spark, data_dir, "DEPOSIT", day), "deposit", day
    )


def withdrawal_currency_count(
    spark: SparkSession, data_dir: str, day: date = CURRENCY_DAY
) -> DataFrame:
    """Count the distinct currencies withdrawn on ``day``."""
    return questions.currency_count_on_day(
        _build_currency_star(spark, data_dir, "WITHDRAWAL", day), "withdrawal", day
    )


def withdrawal_currencies(
    spark: SparkSession, data_dir: str, day: date = CURRENCY_DAY
) -> DataFrame:
    """Return the currencies withdrawn on ``day``."""
    return questions.currencies_on_day(
        _build_currency_star(spark, data_dir, "WITHDRAWAL", day), "withdrawal", day
    )


def deposit_total_by_currency(
    spark: SparkSession,
    data_dir: str,
    day: date = CURRENCY_DAY,
    currency: str | None = None,
) -> DataFrame:
    """Sum the amounts deposited on ``day`` per currency, optionally filtered to one ``currency``."""
    return questions.deposit_total_by_currency(
        _build_currency_star(spark, data_dir, "DEPOSIT", day), day, currency
    )


def _build_event_star(spark: SparkSession, data_dir: str, *table_names: str) -> Star:
    return Dataset(spark, data_dir).star(table_names, [EVENT_NAME])


def _build_currency_star(
    spark: SparkSession, data_dir: str, table_name: str, day: date
) -> Star:
    return Dataset(spark, data_dir).star_of_day(
        [table_name], [EVENT_NAME, CURRENCY], day
    )
