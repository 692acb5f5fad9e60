"""Withdrawal failure prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import within_days
from tallyhouse.functions.naming import named_exprs
from tallyhouse.models.fitting import fit_probability
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Pseudo-count for smoothing each category's failure rate, so rare categories stay near the overall rate.
PRIOR_WEIGHT = 30
FEATURES = (
    "ln(interface_rate / (1 - interface_rate))",
    "ln(currency_rate / (1 - currency_rate))",
    "greatest(least(nvl(try_divide(size - usual_size, size_deviation), 0), 4), -4)",
)


def score_withdrawals(withdrawals: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on settled withdrawals before ``cutoff_date``; return ``id``, ``failed`` and ``p_failed`` for the rest.

    The features are the historical failure rates of the interface and the currency, and the log amount
    standardized per currency. All statistics are computed from the training period only.
    """
    settled = materialize(
        withdrawals.filter("tx_status IN ('complete', 'failed')").select(
            "id",
            "interface",
            "currency",
            *named_exprs(
                failed="tx_status = 'failed'", size="if(amount > 0, ln(amount), NULL)"
            ),
            within_days("event_timestamp", None, cutoff_date - timedelta(days=1)).alias(
                "is_past"
            ),
        ),
        "settled",
    )
    training_df = settled.filter("is_past")
    overall_rate = training_df.agg(
        F.expr("(count_if(failed) + 1) / (count(*) + 2)")
    ).first()[0]
    rate_expr = f"(count_if(failed) + {PRIOR_WEIGHT * overall_rate}D) / (count(*) + {PRIOR_WEIGHT})"
    interface_stats = training_df.groupBy("interface").agg(
        *named_exprs(interface_rate=rate_expr)
    )
    currency_stats = training_df.groupBy("currency").agg(
        *named_exprs(
            currency_rate=rate_expr,
            usual_size="avg(size)",
            size_deviation="stddev_pop(size)",
        )
    )
    for key, stats in ("interface", interface_stats), ("currency", currency_stats):
        settled = lookup_join(
            settled, materialize(stats, key), [key], spread_by="id", how="left"
        )
    features_df = settled.fillna(overall_rate, ["interface_rate", "currency_rate"])
    p_failed = fit_probability(features_df.filter("is_past"), FEATURES, "failed")
    return features_df.filter("NOT is_past").select(
        "id", "failed", p_failed.alias("p_failed")
    )
