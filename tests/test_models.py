"""Test model accuracy on holdout periods and check that holdout data does not leak into scores."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.churn import churn_scores
from tallyhouse.models.failures import score_withdrawals
from tallyhouse.models.forecast import forecast_spreads
from tallyhouse.models.segments import COUNT_COLUMNS, user_segments
from tallyhouse.models.unusual import fraud_by_band, unusual_withdrawals
from tallyhouse.plans import models
from tallyhouse.plans.dataset import Dataset
from tallyhouse.star.model import union_activities
from tests.comparing import assert_rows_equal

ACTIVITY_SCHEMA = (
    "id bigint, event_name string, user_id string, event_timestamp timestamp, amount double, currency string,"
    "interface string, login_type string"
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def compute_mean_squared_error(predicted, actual: pd.Series) -> float:
    return ((predicted - actual.astype(float)) ** 2).mean()


def find_best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(60):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_user_segments_have_near_optimal_kmeans_cost(spark, request, tables):
    users_pdf = models.user_segments(spark, request.getfixturevalue(tables)).toPandas()
    assert users_pdf.user_id.is_unique and sorted(users_pdf.segment.unique()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    points = np.log1p(users_pdf[COUNT_COLUMNS].to_numpy())
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == users_pdf.segment
        )
        >= 0.95
    )
    assert (
        (points - centroids[users_pdf.segment]) ** 2
    ).sum() <= 1.15 * find_best_kmeans_cost(points, 5)


def test_fewer_points_than_segments(frame):
    logins_df = union_activities(
        [
            frame(
                "user_id string, event_name string",
                [(user, "login") for user in ("a", "b", None)],
            )
        ]
    )
    assert_rows_equal(user_segments(logins_df), [("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0)])


def test_failure_scores_outperform_per_interface_baseline(spark, data_dir):
    withdrawals = (
        Dataset(spark, data_dir)
        .activities("WITHDRAWAL")
        .where("tx_status IN ('complete', 'failed')")
    )
    withdrawals = (
        withdrawals.toArrow()
        .to_pandas()
        .assign(did_fail=lambda pdf: pdf.tx_status == "failed")
    )
    train_pdf = withdrawals[
        withdrawals.event_timestamp < pd.Timestamp(models.SCORING_START, tz="UTC")
    ]
    scored_pdf = (
        models.withdrawal_failure_model(spark, data_dir)
        .toPandas()
        .merge(withdrawals, on="id")
    )
    assert len(scored_pdf) == len(withdrawals) - len(
        train_pdf
    ) and scored_pdf.failed.equals(scored_pdf.did_fail)
    interface_baseline = scored_pdf.interface.map(
        train_pdf.groupby("interface").did_fail.mean()
    ).fillna(train_pdf.did_fail.mean())
    assert compute_mean_squared_error(
        scored_pdf.p_failed, scored_pdf.failed
    ) < compute_mean_squared_error(train_pdf.did_fail.mean(), scored_pdf.failed)
    assert compute_roc_auc(scored_pdf.p_failed, scored_pdf.failed) > compute_roc_auc(
        interface_baseline, scored_pdf.failed
    )


def test_failure_scores_have_no_label_leakage(spark, awkward_dir):
    withdrawals_df = Dataset(spark, awkward_dir).activities("WITHDRAWAL")
    relabel_expr = "if(event_timestamp >= '2021-06-01 00:00:00Z' AND tx_status = 'complete', 'failed', tx_status)"
    relabeled_df = withdrawals_df.withColumn("tx_status", F.expr(relabel_expr))
    assert_rows_equal(
        *(
            score_withdrawals(df, date(2021, 6, 1)).drop("failed")
            for df in (withdrawals_df, relabeled_df)
        )
    )


def test_failure_scores_default_to_half_without_training_data(spark, awkward_dir):
    scores_df = models.withdrawal_failure_model(
        spark, awkward_dir, first_day=date(2000, 1, 1)
    )
    assert_rows_equal(scores_df.select("p_failed").distinct(), [(0.5,)])


def test_churn_scores_outperform_constant_and_recency_baselines(spark, data_dir):
    users_pdf = models.churn_model(spark, data_dir).toPandas()
    assert compute_mean_squared_error(
        users_pdf.p_churn, users_pdf.churned
    ) < compute_mean_squared_error(users_pdf.churned.mean(), users_pdf.churned)
    assert compute_roc_auc(users_pdf.p_churn, users_pdf.churned) > compute_roc_auc(
        users_pdf.days_idle, users_pdf.churned
    )


def test_churn_features_and_labels_are_exact_and_scores_ignore_future_data(
    spark, data_dir
):
    activities_df = Dataset(spark, data_dir).activities()
    cutoff_date = date(2021, 9, 1)
    event_ages_by_user = {}
    for row in (
        activities_df.dropna(subset=["user_id", "event_timestamp"])
        .toArrow()
        .to_pylist()
    ):
        event_date = pd.Timestamp(row["event_timestamp"]).tz_convert("UTC").date()
        event_ages_by_user.setdefault(row["user_id"], []).append(
            (cutoff_date - event_date).days
        )
    recent_ages_by_user = {
        user: [age for age in ages if 1 <= age <= 90]
        for user, ages in event_ages_by_user.items()
    }
    churned = {
        user: not any(-90 < age <= 0 for age in ages)
        for user, ages in event_ages_by_user.items()
    }
    expected = [
        (user, len(ages), min(ages), churned[user])
        for user, ages in recent_ages_by_user.items()
        if ages
    ]
    scores_df = churn_scores(activities_df, cutoff_date)
    assert_rows_equal(scores_df.drop("p_churn"), expected)
    history_scores_df = churn_scores(
        activities_df.where("event_timestamp < '2021-09-01 00:00:00Z'"), cutoff_date
    )
    assert_rows_equal(history_scores_df.drop("churned"), scores_df.drop("churned"))


def test_forecast_outperforms_previous_spread_baseline(spark, data_dir):
    forecast_pdf = (
        models.spread_forecast(spark, data_dir).drop("captured_at").toPandas()
    )
    model_mse, baseline_mse = (
        compute_mean_squared_error(forecast_pdf[name], forecast_pdf.spread)
        for name in ("predicted_spread", "previous_spread")
    )
    assert model_mse**0.5 < 0.9 * baseline_mse**0.5


def test_forecast_uses_only_strictly_earlier_quotes(spark, awkward_dir):
    quotes_df = Dataset(spark, awkward_dir).quotes()
    cutoff_date = date(2021, 6, 1)
    rows = sorted(
        quotes_df.selectExpr(
            "unix_micros(captured_at) AS micros", "seq", "book", "spread"
        ).collect()
    )
    expected = [
        (
            row.seq,
            [
                other.spread
                for other in rows
                if other.book == row.book and other.micros < row.micros
            ][-1],
        )
        for row in rows
        if row.micros >= pd.Timestamp(cutoff_date).value // 1000
    ]
    forecast_df = forecast_spreads(quotes_df, cutoff_date)
    assert_rows_equal(forecast_df.select("seq", "previous_spread"), expected)
    change_ts = f"timestamp_micros({rows[-20].micros})"
    perturbed_forecast_df = forecast_spreads(
        quotes_df.withColumn(
            "spread", F.expr(f"if(captured_at >= {change_ts}, 50, spread)")
        ),
        cutoff_date,
    )
    assert_rows_equal(
        *(
            df.where(f"captured_at <= {change_ts}").drop("spread")
            for df in (forecast_df, perturbed_forecast_df)
        )
    )


def test_withdrawal_anomalies_are_ranked_against_per_user_baselines(frame):
    rng, rows = random.Random(0), []
    user_profiles = {
        "small": (10, "mxn", "app", 9),
        "large": (50_000, "mxn", "web", 21),
        "robot": (1, "btc", "api", 3),
    }

    def add_withdrawal(
        user, day, amount, currency, interface, hour, with_login=True
    ) -> int:
        ts = datetime(2020, 1, 1, hour) + timedelta(days=3 * day)
        if with_login:
            rows.append(
                (
                    len(rows),
                    "login",
                    user,
                    ts - timedelta(minutes=5),
                    None,
                    None,
                    None,
                    "2falogin",
                )
            )
        rows.append(
            (
                len(rows),
                "withdrawal",
                user,
                ts,
                amount * rng.uniform(0.8, 1.2),
                currency,
                interface,
                None,
            )
        )
        return len(rows) - 1

    for user, profile in user_profiles.items():
        for day in range(60):
            add_withdrawal(user, day, *profile)
    injected_anomalies = {
        add_withdrawal("small", 70, 50_000, "mxn", "app", 9): "amount",
        add_withdrawal("large", 71, 50_000, "mxn", "api", 21): "interface",
        add_withdrawal("robot", 72, 1, "btc", "api", 21): "time_of_day",
        add_withdrawal("robot", 73, 1, "btc", "api", 3, with_login=False): "login",
        add_withdrawal("large", 74, 0, "btc", "web", 21): "currency",
    }
    ranked = unusual_withdrawals(
        union_activities([frame(ACTIVITY_SCHEMA, rows).selectExpr("*", "id AS seq")])
    )
    ranked = ranked.orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 186))
    assert {row.id: row.main_reason for row in ranked[:5]} == injected_anomalies


def test_fraud_by_band_uses_latest_conclusive_verdict(frame):
    ranked_df = frame(
        "id long, place long", [(10 * rank, rank) for rank in range(1, 7)]
    )
    verdicts = [
        (10, 1, "legitimate"),
        (10, 1, "FRAUD"),
        (20, 1, "fraud"),
        (20, 2, "undecided"),
        (30, 1, None),
    ]
    verdicts += [
        (40, 3, "legitimate "),
        (40, 2, "fraud"),
        (50, 1, "legitimate"),
        (99, 1, "fraud"),
        (None, 1, "fraud"),
    ]
    rows = [
        (seq, datetime(2020, 1, day), id_, verdict)
        for seq, (id_, day, verdict) in enumerate(verdicts)
    ]
    reviews_df = frame(
        "seq long, reviewed_at timestamp, withdrawal_id long, verdict string", rows
    )
    assert_rows_equal(
        fraud_by_band(ranked_df, reviews_df, 2),
        [(1, 3, 2, 2, 2.0, 1.0), (2, 3, 2, 0, 0.0, 1.0)],
    )


def test_top_anomaly_band_has_high_fraud_lift(spark, data_dir):
    assert (
        models.fraud_by_score_band(spark, data_dir).where("band = 1").first().lift > 2
    )
