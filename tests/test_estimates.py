"""Compare sketch-based distinct counts and approximate quantiles with exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.quantiles import approx_tail_quantiles
from tallyhouse.plans import engagement, market, money
from tallyhouse.plans.dataset import Dataset
from tallyhouse.reports.engagement import (
    active_users_between,
    active_users_from_sketches,
    daily_user_sketches,
)
from tests.comparing import assert_rows_equal


def assert_quantiles(summary_pdf: pd.DataFrame, values_pdf: pd.DataFrame) -> None:
    """Assert that each group's count is exact and its quantiles are within the rank error tolerance.

    Both DataFrames must start with the same key columns; the last column of ``values_pdf`` is the measure.
    """
    *key_cols, value_col = values_pdf.columns
    groups = {
        key: group[value_col].to_numpy() for key, group in values_pdf.groupby(key_cols)
    }
    assert len(summary_pdf) == len(groups)
    for *key, size, p50, p90, p99 in summary_pdf.itertuples(index=False):
        group = groups[tuple(key)]
        assert size == len(group) and group.min() <= p50 <= p90 <= p99 <= group.max()
        for probability, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert np.sum(group < estimate) <= (probability + 0.001) * size + 1
            assert np.sum(group <= estimate) >= (probability - 0.001) * size - 1


def test_quantiles_of_a_large_skewed_group(spark):
    df = spark.range(200_000).selectExpr(
        "int(id < 100) AS key", "exp(3 * randn(1)) AS value"
    )
    assert_quantiles(
        approx_tail_quantiles(df, ["key"], "value", "n").toPandas(), df.toPandas()
    )


def test_amount_quantiles(spark, awkward_dir):
    transactions_df = Dataset(spark, awkward_dir).transactions().where("amount > 0")
    amounts_pdf = transactions_df.selectExpr(
        "event_name", "currency", "double(amount)"
    ).toPandas()
    assert_quantiles(
        money.approx_amount_quantiles(spark, awkward_dir).toPandas(), amounts_pdf
    )


def test_spread_quantiles(spark, awkward_dir):
    spreads_pdf = (
        Dataset(spark, awkward_dir)
        .quotes()
        .select("book", "captured_at", "spread")
        .toArrow()
        .to_pandas()
    )
    spreads_pdf["captured_at"] = [
        ts.date().replace(day=1) for ts in spreads_pdf.captured_at.dt.tz_convert("UTC")
    ]
    assert_quantiles(
        market.approx_spread_quantiles(spark, awkward_dir).toPandas(), spreads_pdf
    )


def test_active_user_estimates(spark, awkward_dir):
    users_by_period = {}
    for row in Dataset(spark, awkward_dir).transactions().toArrow().to_pylist():
        day = pd.Timestamp(row["event_timestamp"]).tz_convert("UTC").date()
        for period in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ):
            users_by_period.setdefault(period, set()).add(row["user_id"])
    expected = [(*period, len(users)) for period, users in users_by_period.items()]
    assert_rows_equal(engagement.approx_active_users(spark, awkward_dir), expected)


def test_sketches_have_bounded_size_and_count_distinct_users(spark):
    visits_df = spark.range(600_000).selectExpr(
        "string(pmod(id, 400000)) AS user_id",
        "timestamp_seconds(id div 300000 * 86400) AS event_timestamp",
    )
    sketches_df = daily_user_sketches(visits_df)
    assert all(len(row.users) < 17_000 for row in sketches_df.collect())
    for grain, _, user_count in active_users_from_sketches(sketches_df).collect():
        assert user_count == pytest.approx(
            300_000 if grain == "day" else 400_000, rel=0.03
        )
    for start_date, expected in (
        (date(1970, 1, 1), 400_000),
        (date(1970, 1, 2), 300_000),
        (date(1970, 1, 3), 0),
    ):
        [[user_count]] = active_users_between(
            sketches_df, start_date, date(1970, 1, 9)
        ).collect()
        assert user_count == pytest.approx(expected, rel=0.03)
