"""Anomaly scoring of withdrawals against each user's activity history.

Each feature contributes a surprisal in nats, and the score is their sum. User baselines are leave-one-out, so a
withdrawal cannot mask its own anomaly. Users with little history are scored mostly against the population prior.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_hour
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sets import union_all
from tallyhouse.reports.risk import preceding_login
from tallyhouse.scratch import materialize

# Weight of the population prior, as a pseudo-count of the user's own activities.
PRIOR_WEIGHT = 5
CATEGORICAL_FEATURES = ["currency", "interface", "time_of_day", "login"]
FEATURES = ["amount", *CATEGORICAL_FEATURES]
# Variance floor for log amounts, to avoid division by zero when all amounts in a currency are equal.
MIN_LOG_AMOUNT_VARIANCE = 0.01


def unusual_withdrawals(activities: DataFrame) -> DataFrame:
    """Return each withdrawal with its per-feature surprisal, total ``score``, ``main_reason`` and rank (``place``).

    Rank 1 is the most anomalous. ``login`` is the type of the user's latest login in the preceding day, or ``none``.
    """
    time_of_day = F.expr("concat(hour div 6 * 6, '-', hour div 6 * 6 + 6, ' UTC')")
    with_hour = activities.dropna(subset=["user_id", "event_timestamp"]).withColumn(
        "hour", utc_hour("event_timestamp")
    )
    events = materialize(
        with_hour.withColumn("time_of_day", time_of_day).drop("hour", "tx_status"),
        "events",
    )
    recent_login_type = F.expr(
        "if(unix_seconds(event_timestamp) - unix_seconds(login_timestamp) <= 86400, login_type, 'none')"
    )
    with_login = preceding_login(
        events.filter("event_name = 'withdrawal'").drop("login_type"),
        events.filter("event_name = 'login'"),
    )
    withdrawals = materialize(
        with_login.withColumn("login", recent_login_type), "withdrawals"
    )
    history = union_all([withdrawals, events.filter("event_name != 'withdrawal'")])

    surprisal_exprs = {
        f"{feature}_surprise": f"sum(if(habit = '{feature}', surprise, 0))"
        for feature in FEATURES
    }
    reason_structs = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature}' AS habit)"
        for feature in FEATURES
    )
    scores = (
        union_all(
            [
                _score_categorical_anomalies(withdrawals, history),
                _score_amount_anomalies(withdrawals, history),
            ]
        )
        .groupBy("id")
        .agg(*named_exprs(**surprisal_exprs))
        .select(
            "*",
            *named_exprs(
                main_reason=f"greatest({reason_structs}).habit",
                score=" + ".join(surprisal_exprs),
            ),
        )
    )
    scored = withdrawals.select(
        "id", "user_id", "event_timestamp", "amount", *CATEGORICAL_FEATURES
    ).join(scores, "id")
    return add_running_columns(
        scored, [], [F.desc("score"), "id"], totals={"place": F.lit(1)}
    )


def fraud_by_band(
    ranked: DataFrame, reviews: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Split ranked withdrawals into equal-sized bands by ``place`` and count the confirmed frauds in each.

    Each withdrawal uses its latest ``fraud`` or ``legitimate`` verdict, ignoring case and surrounding spaces.
    ``lift`` is the band's fraud rate divided by the overall rate, and ``caught`` is the cumulative recall: the
    fraction of all frauds found by reviewing up to and including this band.
    """
    verdicts = (
        reviews.withColumn("verdict", F.lower(F.trim("verdict")))
        .filter("verdict IN ('fraud', 'legitimate')")
        .groupBy(F.col("withdrawal_id").alias("id"))
        .agg(
            *named_exprs(is_fraud="max_by(verdict = 'fraud', struct(reviewed_at, seq))")
        )
    )
    ranks = materialize(ranked.select("id", "place"), "places")
    band_expr = f"int((place - 1) * {n_bands:d} div {max(ranks.count(), 1)}) + 1"
    counts = named_exprs(
        n_withdrawals="count(*)",
        n_reviewed="count(is_fraud)",
        n_frauds="count_if(is_fraud)",
    )
    metrics = named_exprs(
        lift="try_divide(try_divide(n_frauds, n_reviewed) * sum(n_reviewed) OVER (), sum(n_frauds) OVER ())",
        caught="try_divide(sum(n_frauds) OVER (ORDER BY band), sum(n_frauds) OVER ())",
    )
    return (
        ranks.join(verdicts, "id", "left")
        .groupBy(*named_exprs(band=band_expr))
        .agg(*counts)
        .select("*", *metrics)
    )


def _score_categorical_anomalies(
    withdrawals: DataFrame, history: DataFrame
) -> DataFrame:
    """Score each categorical value as the negative log of its smoothed leave-one-out frequency for the user."""
    join_keys = ["user_id", "habit", "choice"]
    history_values = history.unpivot(
        "user_id", CATEGORICAL_FEATURES, "habit", "choice"
    ).filter("choice IS NOT NULL")
    user_counts = materialize(
        history_values.groupBy(*join_keys).agg(*named_exprs(times="count(*)")), "habits"
    )
    population_counts = user_counts.groupBy("habit", "choice").agg(
        *named_exprs(users="count(*)")
    )
    priors = population_counts.selectExpr(
        "habit", "choice", "users / sum(users) OVER (PARTITION BY habit) AS share"
    )
    user_total_expr = "sum(times) OVER (PARTITION BY user_id, habit)"
    surprisal = F.expr(
        f"-ln((times - 1 + {PRIOR_WEIGHT} * share) / ({user_total_expr} - 1 + {PRIOR_WEIGHT}))"
    )
    baselines = lookup_join(
        user_counts,
        materialize(priors, "shares"),
        ["habit", "choice"],
        spread_by="user_id",
    )
    withdrawal_values = withdrawals.unpivot(
        ["id", "user_id"], CATEGORICAL_FEATURES, "habit", "choice"
    )
    scored = lookup_join(
        withdrawal_values,
        baselines.withColumn("surprise", surprisal),
        join_keys,
        spread_by="id",
        matches="times",
    )
    return scored.select("id", "habit", "surprise")


def _score_amount_anomalies(withdrawals: DataFrame, history: DataFrame) -> DataFrame:
    """Score each log amount as half its squared z-score against the user's other amounts in the currency.

    Amounts below the smoothed leave-one-out mean score 0.
    """
    user_stats = materialize(
        history.filter("amount > 0")
        .groupBy("user_id", "currency")
        .agg(
            *named_exprs(
                times="count(*)",
                own_mean="avg(ln(amount))",
                own_variance="var_samp(ln(amount))",
            )
        ),
        "sizes",
    )
    currency_stats = user_stats.groupBy("currency").agg(
        *named_exprs(
            usual="avg(own_mean)",
            variance=f"greatest(nvl(avg(own_variance), 1), {MIN_LOG_AMOUNT_VARIANCE})",
        )
    )
    baselines = lookup_join(
        user_stats,
        materialize(currency_stats, "sizes"),
        ["currency"],
        spread_by="user_id",
    )
    leave_one_out_mean = f"(times * own_mean - ln(amount) + {PRIOR_WEIGHT} * usual) / (times - 1 + {PRIOR_WEIGHT})"
    with_baseline = lookup_join(
        withdrawals, baselines, ["user_id", "currency"], spread_by="id", matches="times"
    )
    return with_baseline.filter("amount > 0").selectExpr(
        "id",
        "'amount' AS habit",
        f"pow(greatest(ln(amount) - {leave_one_out_mean}, 0), 2) / (2 * variance) AS surprise",
    )
