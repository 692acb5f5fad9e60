"""Cash flow, balance and risk jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.market.quotes import quotes
from tallyhouse.plans.dataset import Dataset
from tallyhouse.plans.questions import HISTORY_END
from tallyhouse.reports import money, risk


def daily_currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed inflows, outflows and cumulative net flow per currency and day."""
    return money.daily_currency_flows(Dataset(spark, data_dir).transactions())


def running_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's running net position per currency after each completed transaction."""
    return money.running_net_position(Dataset(spark, data_dir).transactions())


def overdrawn_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who withdrew more of a currency than they had deposited, suggesting trades or missing deposits."""
    return money.overdrawn_positions(Dataset(spark, data_dir).transactions())


def withdrawal_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate withdrawals per currency by month, interface and status, with all subtotals."""
    return money.withdrawal_cube(Dataset(spark, data_dir).activities("WITHDRAWAL"))


def top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest depositors per currency and month."""
    return money.top_depositors(Dataset(spark, data_dir).activities("DEPOSIT"))


def frequent_depositor_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's sixth deposit."""
    return money.frequent_depositor_since(
        Dataset(spark, data_dir).activities("DEPOSIT")
    )


def dormant_funded_users(
    spark: SparkSession, data_dir: str, day: date = HISTORY_END
) -> DataFrame:
    """Return the remaining balances of users inactive for more than 180 days as of ``day``."""
    return money.dormant_funded_users(Dataset(spark, data_dir).activities(), day)


def transactions_valued_in_mxn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to MXN at the latest mid price as of its timestamp."""
    dataset = Dataset(spark, data_dir)
    return money.convert_to_currency(
        dataset.transactions(), quotes(dataset.responses(), books=None), home="mxn"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-tail transaction amounts per currency, as a basis for setting limits."""
    return money.amount_quantiles(Dataset(spark, data_dir).transactions())


def withdrawal_preceding_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each withdrawal to the user's most recent login as of that withdrawal."""
    dataset = Dataset(spark, data_dir)
    withdrawals_df = dataset.activities("WITHDRAWAL").select(
        "id", "user_id", "event_timestamp", "interface"
    )
    return risk.preceding_login(withdrawals_df, dataset.activities("EVENT"))


def rapid_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals made within an hour after the user deposited the same currency."""
    return risk.rapid_withdrawals(Dataset(spark, data_dir).transactions())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by matching crypto withdrawals and deposits."""
    return risk.linked_accounts(Dataset(spark, data_dir).transactions())
