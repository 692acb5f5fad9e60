"""User engagement and retention reports. Inputs are cleaned rows with the `schemas.ACTIVITY` schema.

Windows partitioned by user always run on daily or monthly aggregates, so partition size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date, utc_month
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sessions import sessionize
from tallyhouse.scratch import materialize

ACTIVITY_TYPES = ("deposit", "withdrawal", "login")
COUNT_BY_ACTIVITY_TYPE = {
    f"n_{event}s": f"count_if(event_name = '{event}')" for event in ACTIVITY_TYPES
}
# 2**14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
_MERGED_ESTIMATE = "hll_sketch_estimate(hll_union_agg(users))"


def daily_kpis(activities: DataFrame) -> DataFrame:
    """Count activities, distinct users and distinct currencies per day."""
    with_date = activities.filter("event_timestamp IS NOT NULL").withColumn(
        "event_date", utc_date("event_timestamp")
    )
    per_user_or_currency = with_date.groupingSets(
        [["event_date", "user_id"], ["event_date", "currency"]],
        "event_date",
        "user_id",
        "currency",
    ).agg(*named_exprs(**COUNT_BY_ACTIVITY_TYPE, per_user="grouping(currency)"))
    return per_user_or_currency.groupBy("event_date").agg(
        *named_exprs(
            **{name: f"sum({name} * per_user)" for name in COUNT_BY_ACTIVITY_TYPE},
            active_users="count(user_id) FILTER (WHERE n_deposits + n_withdrawals > 0)",
            login_users="count(user_id) FILTER (WHERE n_logins > 0)",
            deposit_currencies="count(currency) FILTER (WHERE n_deposits > 0)",
            withdrawal_currencies="count(currency) FILTER (WHERE n_withdrawals > 0)",
        )
    )


def user_summary(activities: DataFrame, known_users: DataFrame) -> DataFrame:
    """Return one profile row per known user, including users with no activity."""
    per_day_or_currency = (
        activities.withColumn("event_date", utc_date("event_timestamp"))
        .groupingSets(
            [["user_id", "event_date"], ["user_id", "currency"]],
            "user_id",
            "event_date",
            "currency",
        )
        .agg(
            *named_exprs(
                **COUNT_BY_ACTIVITY_TYPE,
                per_day="grouping(currency)",
                first_deposit="min(event_timestamp) FILTER (WHERE event_name = 'deposit')",
                last_login="max(event_timestamp) FILTER (WHERE event_name = 'login')",
            )
        )
    )
    currency_sort_key = "struct(-(n_deposits + n_withdrawals), currency)"
    profiles = per_day_or_currency.groupBy("user_id").agg(
        *named_exprs(
            **{name: f"sum({name} * per_day)" for name in COUNT_BY_ACTIVITY_TYPE},
            active_days="count(event_date)",
            first_deposit="min(first_deposit)",
            last_login="max(last_login)",
            main_currency=f"min_by(currency, {currency_sort_key}) FILTER (WHERE currency IS NOT NULL)",
        )
    )
    return known_users.join(profiles, "user_id", "left").fillna(
        0, [*COUNT_BY_ACTIVITY_TYPE, "active_days"]
    )


def rolling_active_users(
    transactions: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact active user counts for each calendar day, over trailing windows of ``spans`` days.

    Each user is counted once, under their most recent active day. Users with the same active day and the same gap
    to their next one are pre-aggregated before that gap is exploded into one row per day.
    """
    user_days = transactions.select(
        "user_id", utc_date("event_timestamp").alias("day")
    ).distinct()
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gaps = materialize(
        user_days.select(
            "day",
            F.least(F.datediff(next_active_day, "day"), F.lit(max(spans))).alias(
                "wait"
            ),
        )
        .groupBy("day", "wait")
        .agg(*named_exprs(users="count(*)")),
        "waits",
    )
    gap_days = gaps.selectExpr("day", "users", "explode(sequence(0, wait - 1)) AS age")
    active_counts = gap_days.groupBy(*named_exprs(event_date="date_add(day, age)")).agg(
        *named_exprs(
            **{
                f"active_{span}d": f"sum(if(age < {span:d}, users, 0))"
                for span in spans
            }
        )
    )
    date_spine = gaps.agg(*named_exprs(days="sequence(min(day), max(day))")).selectExpr(
        "explode(days) AS event_date"
    )
    return date_spine.join(active_counts, "event_date", "left").fillna(0)


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the monthly retention of transacting users, with cohorts defined by the month of first deposit."""
    user_months = transactions.groupBy(
        "user_id", utc_month("event_timestamp").alias("month")
    ).agg(*named_exprs(deposited="bool_or(event_name = 'deposit')"))
    cohort_month = F.expr("min(if(deposited, month, NULL))").over(
        Window.partitionBy("user_id")
    )
    return (
        user_months.withColumn("cohort_month", cohort_month)
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            *named_exprs(month_offset="int(months_between(month, cohort_month))"),
        )
        .agg(*named_exprs(n_active="count(*)"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .selectExpr(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "n_active",
            "n_active / cohort_size AS retention",
        )
    )


def activation_funnel(activities: DataFrame) -> DataFrame:
    """Return when each user first reached each stage of the ordered funnel: login, deposit, withdrawal."""
    events = materialize(
        activities.select("user_id", "event_name", "event_timestamp", "seq").dropna(),
        "events",
    )

    def get_first_timestamps(df: DataFrame, output_column: str) -> DataFrame:
        return materialize(
            df.groupBy("user_id").agg(F.min("event_timestamp").alias(output_column)),
            output_column,
        )

    def get_next_stage(
        previous_stage: DataFrame, since_column: str, event_name: str
    ) -> DataFrame:
        joined = lookup_join(
            events.filter(f"event_name = '{event_name}'"),
            previous_stage,
            ["user_id"],
            spread_by="seq",
        )
        subsequent_events = joined.filter(f"event_timestamp >= {since_column}")
        return get_first_timestamps(subsequent_events, f"next_{event_name}")

    logins = get_first_timestamps(events.filter("event_name = 'login'"), "first_login")
    deposits = get_next_stage(logins, "first_login", "deposit")
    withdrawals = get_next_stage(deposits, "next_deposit", "withdrawal")
    stage = F.expr(
        "nvl2(next_withdrawal, 'withdrawal', nvl2(next_deposit, 'deposit', 'login'))"
    )
    return (
        logins.join(deposits, "user_id", "left")
        .join(withdrawals, "user_id", "left")
        .withColumn("stage", stage)
    )


def activity_sessions(activities: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessionize each user's activities, starting a new session after a gap of more than ``idle_minutes``."""
    aggregations = {
        f"n_{event}s": ("sum", f"int(event_name = '{event}')")
        for event in ("login", "deposit", "withdrawal")
    }
    user_activities = activities.filter("user_id IS NOT NULL")
    return sessionize(
        user_activities, ["user_id"], "event_timestamp", idle_minutes * 60, aggregations
    )


def login_type_mix(logins: DataFrame) -> DataFrame:
    """Return the login count, distinct user count and share of logins for each login type per month."""
    return (
        logins.filter("event_timestamp IS NOT NULL")
        .groupBy(utc_month("event_timestamp").alias("login_month"), "login_type")
        .agg(*named_exprs(n_logins="count(*)", n_users="count(DISTINCT user_id)"))
        .withColumn(
            "share", F.expr("n_logins / sum(n_logins) OVER (PARTITION BY login_month)")
        )
    )


def heavy_login_users(logins: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return users who account for more than ``min_share`` of all logins with a non-null ``user_id``.

    Partial aggregation before the shuffle makes exact counts almost as cheap as a sketch, so ``approx_logins`` is
    exact despite its name.
    """
    login_counts = (
        logins.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*named_exprs(approx_logins="count(*)"))
    )
    login_counts = materialize(login_counts, "logins")
    total = login_counts.agg(F.sum("approx_logins")).scalar()
    return login_counts.withColumn("total_logins", total).filter(
        F.expr("approx_logins / total_logins") > min_share
    )


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per ``event_date``."""
    # Hash the id first: the sketch ignores empty strings, which are valid user ids.
    sketch = f"hll_sketch_agg(xxhash64(user_id), {HLL_LG_CONFIG_K})"
    return transactions.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        *named_exprs(users=sketch)
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate active users per day, month and year by merging daily sketches."""
    periods = "'day', event_date, 'month', trunc(event_date, 'month'), 'year', trunc(event_date, 'year')"
    return (
        sketches.selectExpr(f"stack(3, {periods}) AS (grain, period_start)", "users")
        .groupBy("grain", "period_start")
        .agg(*named_exprs(approx_users=_MERGED_ESTIMATE))
    )


def active_users_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate active users from ``start`` to ``end``, inclusive, by merging daily sketches."""
    return sketches.filter(F.col("event_date").between(start, end)).agg(
        *named_exprs(approx_users=_MERGED_ESTIMATE)
    )
