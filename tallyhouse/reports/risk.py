"""Risk reports on suspicious activity. Inputs are cleaned rows with the `schemas.ACTIVITY` schema.

Each report matches rows by time within a user or amount group, without building the group's Cartesian product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_SECOND, time_bucket
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import as_of_join, lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.scratch import materialize

FIAT_CURRENCIES = ("mxn", "usd")
LOGIN_SPAN_SECONDS = 3600


def preceding_login(withdrawals: DataFrame, logins: DataFrame) -> DataFrame:
    """Add the ``login_timestamp`` and ``login_type`` of the user's latest login at or before each withdrawal."""
    login_events = logins.selectExpr(
        "user_id", "seq", "event_timestamp AS login_timestamp", "login_type"
    )
    return as_of_join(
        withdrawals,
        login_events,
        ["user_id"],
        "event_timestamp",
        "login_timestamp",
        tie_break="seq",
    )


def login_spans(logins: DataFrame) -> DataFrame:
    """Return the first and last login per user and hourly bucket, as input for `flag_recent_login`."""
    return (
        logins.dropna(subset=["user_id", "event_timestamp"])
        .groupBy(
            "user_id", time_bucket("event_timestamp", LOGIN_SPAN_SECONDS).alias("hour")
        )
        .agg(
            *named_exprs(
                first_login="min(event_timestamp)", last_login="max(event_timestamp)"
            )
        )
    )


def flag_recent_login(withdrawals: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``logged_in``, true if the user logged in during the hour up to the withdrawal.

    It is enough to check the first login in the withdrawal's hourly bucket and the last login in the previous one.
    Withdrawals are exploded to both buckets, so the much larger ``spans`` is shuffled at most once. ``spans`` may
    have several rows per user and hour. Duplicate withdrawals are distinguished by a nondeterministic row id, so
    ``withdrawals`` must be materialized.
    """
    spans = prefilter_by_users(spans, withdrawals).select(
        "user_id", "hour", "first_login", "last_login"
    )
    hour = time_bucket("event_timestamp", LOGIN_SPAN_SECONDS)
    with_row_id = withdrawals.withColumn("_position", F.monotonically_increasing_id())
    exploded = with_row_id.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    joined = lookup_join(
        exploded, spans, ["user_id", "hour"], spread_by="id", how="left"
    )
    lookback_start = f"event_timestamp - INTERVAL {LOGIN_SPAN_SECONDS} SECONDS"
    is_recent = (
        f"(first_login <= event_timestamp AND last_login >= {lookback_start}) IS TRUE"
    )
    return (
        joined.groupBy(*with_row_id.columns)
        .agg(*named_exprs(logged_in=f"bool_or({is_recent})"))
        .drop("_position")
    )


def prefilter_by_users(df: DataFrame, other: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the users in ``other`` to shrink a later join, if they can be broadcast and ``df`` cannot."""
    users = other.select("user_id").distinct()
    return (
        df.join(F.broadcast(users), "user_id", "left_semi")
        if is_broadcastable(users) and not is_broadcastable(df)
        else df
    )


def rapid_withdrawals(transactions: DataFrame, minutes: int = 60) -> DataFrame:
    """Return withdrawals made within ``minutes`` after deposits of the same user and currency, with deposit totals.

    Each total is the difference between the running deposit totals at the end and the start of the withdrawal's
    lookback window.
    """
    tx_columns = ["id", "user_id", "currency", "event_timestamp", "amount"]
    # Timestamp ties sort as window start (-1), deposits (0), window end (1), so both bounds are inclusive.
    events = transactions.selectExpr(
        *tx_columns,
        "explode(if(event_name = 'deposit', array(0), array(-1, 1))) AS edge",
    )
    sort_timestamp = F.expr(
        f"if(edge < 0, event_timestamp - INTERVAL {minutes * 60:d} SECONDS, event_timestamp)"
    )
    running_totals = add_running_columns(
        events.withColumn("moment", sort_timestamp),
        ["user_id", "currency"],
        ["moment", "edge", "id"],
        totals={
            "deposits": F.expr("int(edge = 0)"),
            "deposited": F.expr("if(edge = 0, amount, 0)"),
        },
        previous={"last_deposit": F.expr("if(edge = 0, moment, NULL)")},
    )
    return (
        running_totals.filter("edge != 0")
        .groupBy(*tx_columns)
        .agg(
            *named_exprs(
                n_deposits="sum(edge * deposits)",
                deposited_amount="sum(if(edge < 0, -deposited, deposited))",
                last_deposit="max(last_deposit)",
            )
        )
        .filter("n_deposits > 0")
    )


def linked_accounts(transactions: DataFrame, minutes: int = 30) -> DataFrame:
    """Find connected components of users linked by inferred crypto transfers, labeled by their lowest ``user_id``."""
    components = connected_components(
        transfer_links(transactions, minutes), "user_id", "partner_id"
    )
    return components.toDF("user_id", "group_id", "group_size")


def transfer_links(transactions: DataFrame, minutes: int) -> DataFrame:
    """Return a subset of transfer edges, at most two per transaction, that preserves connectivity between users.

    A transfer is a withdrawal followed 0 to ``minutes`` later by a deposit of the same cryptocurrency and amount.
    With time buckets of that length, the two fall in the same bucket or in adjacent ones. In each such candidate
    group, one withdrawal matches every deposit that any withdrawal in the group matches: the earliest for a single
    bucket, the latest for adjacent buckets. The same holds for the latest or earliest deposit, respectively. These
    two hubs match each other, so it is enough to link every transaction to the hub of the opposite type.
    """
    crypto_transactions = transactions.filter(
        ~F.col("currency").isin(*FIAT_CURRENCIES)
    ).filter("amount > 0")
    event_columns = named_exprs(
        is_deposit="event_name = 'deposit'", micros="unix_micros(event_timestamp)"
    )
    bucket = time_bucket("event_timestamp", minutes * 60).alias("cell")
    bucketed = materialize(
        crypto_transactions.select(
            "id", "user_id", "currency", "amount", *event_columns, bucket
        ),
        "moves",
    )
    group_keys = ["currency", "amount", "withdrawal_cell", "across_border"]
    candidates = bucketed.selectExpr(
        "*", "explode(array(false, true)) AS across_border"
    ).selectExpr(
        "*",
        "cell - int(is_deposit AND across_border) AS withdrawal_cell",
        "struct(if(is_deposit = across_border, micros, -micros) AS rank, user_id, micros) AS as_hub",
    )
    hubs = candidates.groupBy(*group_keys).agg(
        *named_exprs(
            payer="min(as_hub) FILTER (WHERE NOT is_deposit)",
            payee="min(as_hub) FILTER (WHERE is_deposit)",
            seats="count(*)",
        )
    )
    hubs = materialize(hubs.filter("payer IS NOT NULL AND payee IS NOT NULL"), "hubs")
    delay_micros = "if(is_deposit, micros - payer.micros, payee.micros - micros)"
    return (
        lookup_join(candidates, hubs, group_keys, spread_by="id", matches="seats")
        .filter(f"{delay_micros} BETWEEN 0 AND {minutes * 60 * MICROS_PER_SECOND:d}")
        .selectExpr(
            "user_id", "if(is_deposit, payer.user_id, payee.user_id) AS partner_id"
        )
    )
