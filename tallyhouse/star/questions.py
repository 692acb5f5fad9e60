"""Business queries over the star schema. Dates are in UTC, and transactions are included regardless of status."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import within_days
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.rows import filter_allowed_values
from tallyhouse.operators.sets import union_with_label
from tallyhouse.star.model import (
    CURRENCY,
    EVENT_NAME,
    FACT_TABLE,
    USERS,
    Dimension,
    Star,
)


def active_users_on_day(star: Star, day: date) -> DataFrame:
    """Count the distinct users who made a deposit or a withdrawal on ``day``."""
    transactions = _filter_date_range(
        _get_event_facts(star, ["deposit", "withdrawal"]), day, day
    )
    return transactions.agg(*named_exprs(active_users="count(DISTINCT user_id)"))


def users_without_deposit(star: Star) -> DataFrame:
    """Return users in the users dimension who have never made a deposit."""
    depositors = _get_event_facts(star, ["deposit"]).select("user_id").distinct()
    return (
        star.tables[USERS]
        .filter("user_id IS NOT NULL")
        .join(depositors, "user_id", "left_anti")
        .select("user_id")
    )


def frequent_depositors(star: Star, day: date, more_than: int = 5) -> DataFrame:
    """Return users with over ``more_than`` deposits on or before ``day``, by descending count."""
    return _frequent_users(_get_event_facts(star, ["deposit"]), day, more_than)


def frequent_actors(star: Star, day: date, more_than: int = 5) -> DataFrame:
    """Return users with over ``more_than`` activities of any type on or before ``day``, by descending count."""
    return _frequent_users(star.tables[FACT_TABLE], day, more_than)


def last_login(star: Star) -> DataFrame:
    """Return each user's latest login timestamp, most recent first."""
    latest_logins = (
        _get_event_facts(star, ["login"])
        .groupBy("user_id")
        .agg(*named_exprs(last_login="max(event_timestamp)"))
    )
    return _sort_by_measure_desc(latest_logins)


def logins_between(star: Star, first: date, last: date) -> DataFrame:
    """Count logins per user from ``first`` to ``last`` inclusive, sorted by descending count."""
    logins = _filter_date_range(_get_event_facts(star, ["login"]), first, last)
    return _sort_by_measure_desc(
        logins.groupBy("user_id").agg(*named_exprs(logins="count(*)"))
    )


def currencies_on_day(star: Star, event_name: str, day: date) -> DataFrame:
    """Return the distinct currencies of the deposits or withdrawals on ``day``."""
    return (
        _filter_date_range(_get_event_facts(star, [event_name], CURRENCY), day, day)
        .select("currency_name")
        .distinct()
    )


def currency_count_on_day(star: Star, event_name: str, day: date) -> DataFrame:
    """Count the distinct currencies of the deposits or withdrawals on ``day``."""
    return currencies_on_day(star, event_name, day).agg(
        *named_exprs(n_currencies="count(*)")
    )


def deposit_total_by_currency(
    star: Star, day: date, currency: str | None = None
) -> DataFrame:
    """Sum the deposits on ``day`` by currency, largest first, optionally filtered to one ``currency``."""
    deposits = _filter_date_range(
        _get_event_facts(star, ["deposit"], CURRENCY), day, day
    )
    if currency is not None:
        deposits = filter_allowed_values(deposits, "currency_name", [currency])
    return _sort_by_measure_desc(
        deposits.groupBy("currency_name").agg(*named_exprs(total_amount="sum(amount)"))
    )


def daily_briefing(star: Star, day: date) -> DataFrame:
    """Return all daily metrics for ``day`` as rows of ``measure``, ``currency_name`` and ``value``."""
    metrics = {
        "active_users": active_users_on_day(star, day).toDF("value"),
        "deposit_currencies": currency_count_on_day(star, "deposit", day).toDF("value"),
        "withdrawal_currencies": currency_count_on_day(star, "withdrawal", day).toDF(
            "value"
        ),
        "deposited": deposit_total_by_currency(star, day).toDF(
            "currency_name", "value"
        ),
    }
    return union_with_label(metrics, "measure").select(
        "measure", "currency_name", "value"
    )


def _get_event_facts(
    star: Star, event_names: Sequence[str], *dimensions: Dimension
) -> DataFrame:
    return filter_allowed_values(
        star.named_facts(EVENT_NAME, *dimensions, how="inner"),
        "event_name",
        event_names,
    )


def _filter_date_range(facts: DataFrame, first: date | None, last: date) -> DataFrame:
    """Filter facts to an inclusive date range, with ``event_month`` predicates for partition pruning."""
    facts = facts.filter(f"event_month <= DATE '{last:%Y-%m-%d}'")
    if first is not None:
        facts = facts.filter(f"event_month >= DATE '{first:%Y-%m}-01'")
    return facts.filter(within_days("event_timestamp", first, last))


def _frequent_users(facts: DataFrame, day: date, more_than: int) -> DataFrame:
    counts = (
        _filter_date_range(facts, None, day)
        .groupBy("user_id")
        .agg(*named_exprs(n_events="count(event_name_id)"))
    )
    return _sort_by_measure_desc(counts.filter(f"n_events > {more_than:d}"))


def _sort_by_measure_desc(df: DataFrame) -> DataFrame:
    key, measure = df.columns
    return df.orderBy(F.desc_nulls_last(measure), key)
