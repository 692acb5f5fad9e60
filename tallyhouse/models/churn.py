"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.models.fitting import fit_probability
from tallyhouse.scratch import materialize

FEATURES = (
    "days_idle / 30",
    "ln(days_idle)",
    "ln(n_recent)",
    "ln(recent_days)",
    "log1p(earlier_days)",
    # Interaction term: inactivity is a stronger signal for users who were frequently active.
    "ln(recent_days) * days_idle / 30",
)


def churn_scores(
    activities: DataFrame,
    cutoff_date: date,
    span_days: int = 90,
    training_spans: int = 2,
) -> DataFrame:
    """Predict the churn probability of each user active in the ``span_days`` before ``cutoff_date``.

    Churn means no activity in the ``span_days`` starting at the cutoff. Training examples use cutoffs one or more
    spans earlier, so all their labels were known before ``cutoff_date``. The returned ``churned`` is the outcome
    observed in ``activities``; it does not leak into ``p_churn``.
    """
    daily_activity = (
        activities.filter("user_id IS NOT NULL")
        .groupBy(
            "user_id",
            F.datediff(F.lit(cutoff_date), utc_date("event_timestamp")).alias(
                "days_ago"
            ),
        )
        .agg(*named_exprs(activities="count(*)"))
    )
    recent_filter = f"FILTER (WHERE age BETWEEN 1 AND {span_days:d})"
    examples = materialize(
        daily_activity.selectExpr(
            "*", f"explode(sequence(0, {training_spans:d})) AS spans_ago"
        )
        .withColumn("age", F.expr(f"days_ago - spans_ago * {span_days:d}"))
        .filter(f"age > -{span_days:d} AND age <= {2 * span_days:d}")
        .groupBy("user_id", "spans_ago")
        .agg(
            *named_exprs(
                n_recent=f"sum(activities) {recent_filter}",
                days_idle=f"min(age) {recent_filter}",
                recent_days=f"count(*) {recent_filter}",
                earlier_days=f"count_if(age > {span_days:d})",
                churned="min(age) > 0",
            )
        )
        .filter("recent_days > 0"),
        "examples",
    )
    p_churn = fit_probability(
        examples.filter("spans_ago > 0"), FEATURES, "churned"
    ).alias("p_churn")
    return examples.filter("spans_ago = 0").select(
        "user_id", "n_recent", "days_idle", "churned", p_churn
    )
