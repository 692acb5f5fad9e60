"""Cash flow and balance reports. Inputs are cleaned rows with the `schemas.ACTIVITY` schema.

Amounts are never summed across currencies.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date, utc_month, within_days
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.quantiles import approx_tail_quantiles
from tallyhouse.operators.rows import top_n_per_key
from tallyhouse.operators.sets import union_all
from tallyhouse.scratch import materialize

# Compute net values by summing signed amounts: subtracting two decimal sums would lose a digit of scale in Spark.
SIGNED_AMOUNT = "if(event_name = 'withdrawal', -amount, amount)"
IS_COMPLETE = "tx_status = 'complete'"


def daily_currency_flows(transactions: DataFrame) -> DataFrame:
    """Sum completed deposits and withdrawals per currency and day, with the daily and cumulative net flow."""
    daily_flows = (
        transactions.filter(IS_COMPLETE)
        .groupBy("currency", utc_date("event_timestamp").alias("event_date"))
        .agg(
            *named_exprs(
                deposited="sum(if(event_name = 'deposit', amount, 0))",
                withdrawn="sum(if(event_name = 'withdrawal', amount, 0))",
                net_flow=f"sum({SIGNED_AMOUNT})",
            )
        )
    )
    cumulative_window = Window.partitionBy("currency").orderBy("event_date")
    return daily_flows.withColumn(
        "cumulative_net", F.sum("net_flow").over(cumulative_window)
    )


def running_net_position(transactions: DataFrame) -> DataFrame:
    """Compute the running balance of completed transactions per user and currency.

    On equal timestamps, deposits sort before withdrawals, then by ascending id.
    """
    entries = transactions.filter(IS_COMPLETE).selectExpr(
        "event_name",
        "id",
        "user_id",
        "currency",
        "event_timestamp",
        f"{SIGNED_AMOUNT} AS signed_amount",
    )
    order_by = ["event_timestamp", "event_name", "id"]
    return add_running_columns(
        entries,
        ["user_id", "currency"],
        order_by,
        totals={"net_position": F.col("signed_amount")},
    )


def overdrawn_positions(transactions: DataFrame) -> DataFrame:
    """Return the first overdraft time, overdraft count and lowest balance per overdrawn user and currency.

    An overdraft is a withdrawal that leaves the balance negative.
    """
    return (
        running_net_position(transactions)
        .filter("net_position < 0 AND signed_amount < 0")
        .groupBy("user_id", "currency")
        .agg(
            *named_exprs(
                first_overdraft="min(event_timestamp)",
                n_overdrafts="count(*)",
                lowest="min(net_position)",
            )
        )
    )


def withdrawal_cube(withdrawals: DataFrame) -> DataFrame:
    """Aggregate withdrawals per currency over a cube of month, interface and status; null marks a subtotal."""
    dimensions = ["event_month", "interface", "tx_status"]
    per_user = (
        withdrawals.withColumn("event_month", utc_month("event_timestamp"))
        .groupBy("currency", *dimensions, "user_id")
        .agg(*named_exprs(withdrawals="count(*)", amount="sum(amount)"))
    )
    grouping_sets = [["currency"]]
    for dimension in dimensions:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    return per_user.groupingSets(grouping_sets, "currency", *dimensions).agg(
        *named_exprs(
            n_withdrawals="sum(withdrawals)",
            n_users="count(DISTINCT user_id)",
            total_amount="sum(amount)",
        )
    )


def top_depositors(deposits: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` depositors per currency and month, with their share of the total deposited."""
    group_keys = ["currency", "event_month"]
    per_user = (
        deposits.withColumn("event_month", utc_month("event_timestamp"))
        .groupBy(*group_keys, "user_id")
        .agg(*named_exprs(total_amount="sum(amount)"))
    )
    totals = per_user.groupBy(*group_keys).agg(
        *named_exprs(all_users="sum(total_amount)")
    )
    top_users = top_n_per_key(
        per_user, group_keys, [F.desc("total_amount"), "user_id"], places
    )
    share = "try_divide(double(total_amount), double(all_users)) AS share"
    return top_users.join(totals, group_keys).selectExpr(
        *group_keys, "place", "user_id", "total_amount", share
    )


def frequent_depositor_since(deposits: DataFrame, threshold: int = 5) -> DataFrame:
    """For each user with more than ``threshold`` deposits, return the deposit that first exceeded that count."""
    deposits = materialize(
        deposits.select("user_id", "event_timestamp", "id"), "deposits"
    )
    totals = deposits.groupBy("user_id").agg(
        *named_exprs(first_deposit="min(event_timestamp)", n_deposits="count(*)")
    )
    qualifying = top_n_per_key(
        deposits, ["user_id"], ["event_timestamp", "id"], threshold + 1
    ).filter(f"place > {threshold:d}")
    return qualifying.join(totals, "user_id").selectExpr(
        "user_id",
        "first_deposit",
        "event_timestamp AS frequent_since",
        "id AS deposit_id",
        "n_deposits",
    )


def dormant_funded_users(
    activities: DataFrame, as_of: date, idle_days: int = 180
) -> DataFrame:
    """Return the positive balances of users who had been inactive for more than ``idle_days`` on ``as_of``."""
    balances = (
        activities.filter(within_days("event_timestamp", None, as_of))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "currency")
        .agg(
            *named_exprs(
                net_position=f"sum({SIGNED_AMOUNT}) FILTER (WHERE {IS_COMPLETE})",
                latest="max(event_timestamp)",
            )
        )
    )
    return (
        balances.withColumn(
            "last_activity", F.max("latest").over(Window.partitionBy("user_id"))
        )
        .withColumn("days_idle", F.datediff(F.lit(as_of), utc_date("last_activity")))
        .filter(f"days_idle > {idle_days:d} AND net_position > 0")
        .drop("latest")
    )


def convert_to_currency(
    transactions: DataFrame, quotes: DataFrame, home: str = "mxn"
) -> DataFrame:
    """Convert amounts to ``home`` at the mid price of the ``<currency>_<home>`` book as of each transaction."""
    amounts = materialize(
        transactions.select(
            "event_name", "id", "event_timestamp", "currency", "amount"
        ),
        "wanted",
    )
    home_quotes = quotes.filter(F.col("book").endswith(f"_{home}"))
    mid_prices = home_quotes.selectExpr(
        "book", "seq", "captured_at AS quoted_at", "(bid + ask) / 2 AS rate"
    )
    is_home_currency = F.col("currency").eqNullSafe(home)
    foreign = amounts.filter(~is_home_currency).withColumn(
        "book", F.concat("currency", F.lit(f"_{home}"))
    )
    foreign_with_rate = as_of_join(
        foreign, mid_prices, ["book"], "event_timestamp", "quoted_at", "seq"
    ).drop("book")
    with_rate = union_all(
        [
            foreign_with_rate,
            amounts.filter(is_home_currency).withColumn("rate", F.lit(1.0)),
        ]
    )
    return with_rate.withColumn(f"value_{home}", F.expr("double(amount) * rate"))


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate central and upper-tail quantiles of positive amounts per transaction type and currency."""
    return approx_tail_quantiles(
        transactions.filter("amount > 0"),
        ["event_name", "currency"],
        "amount",
        count_as="n_rows",
    )
