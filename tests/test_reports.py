"""Tests for the exact reports, using small synthetic datasets and hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse.reports import engagement, money, quality
from tallyhouse.star.model import union_activities
from tests.comparing import assert_rows_equal

JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)


def make_timestamp(
    day: int, hour: int = 0, minute: int = 0, month: int = 1
) -> datetime:
    return datetime(2020, month, day, hour, minute)


def make_date(day: int) -> date:
    return date(2020, 1, day)


@pytest.fixture
def activities(frame):
    rows = [
        ("deposit", "ana", make_timestamp(1, 8), 10, "mxn", "complete", None, None),
        ("login", "ana", make_timestamp(1, 9), None, None, None, None, "login"),
        ("deposit", "ana", make_timestamp(1, 9, 30), 5, "mxn", "failed", None, None),
        ("withdrawal", "ana", make_timestamp(3), 12, "mxn", "complete", "app", None),
        (
            "deposit",
            "ana",
            make_timestamp(1, month=3),
            4,
            "btc",
            "complete",
            None,
            None,
        ),
        ("deposit", "bo", make_timestamp(1, 8), 45, "mxn", "complete", None, None),
        ("login", "bo", make_timestamp(3), None, None, None, None, "2falogin"),
        ("withdrawal", "Bo ", make_timestamp(3), 1, "MXN", "complete", "web", None),
        ("login", None, make_timestamp(3), None, None, None, None, "login"),
        ("login", "bo", None, None, None, None, None, "login"),
    ]
    schema = """seq long, id long, event_name string, user_id string, event_timestamp timestamp, amount int,
                currency string, tx_status string, interface string, login_type string"""
    activities_df = union_activities(
        [frame(schema, [(i, i, *row) for i, row in enumerate(rows)])]
    )
    return lambda *event_names: (
        activities_df.filter(activities_df.event_name.isin(*event_names))
        if event_names
        else activities_df
    )


@pytest.fixture
def transactions(activities):
    return activities("deposit", "withdrawal")


@pytest.fixture
def known(frame):
    return frame("user_id string", [("ana",), ("bo",), ("idle",)])


@pytest.fixture
def raw(frame):
    """Raw deposits: a negative amount then a valid one for the same ID, an exact duplicate, a null user and a null amount."""
    cases = [
        (1, 5, -3, "u"),
        (1, 5, 3, "u"),
        (2, 2, 10, "u"),
        (2, 2, 10, "u"),
        (3, 4, 7, None),
        (4, 4, None, "v"),
    ]
    rows = [
        (seq, make_date(5), id_, make_timestamp(day), user, amount, "mxn", "ok")
        for seq, (id_, day, amount, user) in enumerate(cases)
    ]
    schema = """seq long, load_date date, id long, event_timestamp timestamp, user_id string, amount int,
                currency string, tx_status string"""
    return {"DEPOSIT": frame(schema, rows)}


def test_rejected_rows(raw):
    expected = [
        (0, "negative_amount", None),
        (1, "duplicate_id", 0),
        (3, "duplicate_id", 2),
        (4, "missing_value", None),
    ]
    assert_rows_equal(
        quality.rejected_rows(raw).select("seq", "reason", "first_seq"), expected
    )


def test_conflicting_ids(raw):
    assert_rows_equal(quality.conflicting_ids(raw), [("DEPOSIT", 1, 2, 2, 0, True)])


def test_amount_reconciliation(raw):
    assert_rows_equal(
        quality.amount_reconciliation(raw),
        [("DEPOSIT", "mxn", 6, 2, 27, 13, -3, 7, 10)],
    )


def test_late_arrivals(raw):
    assert_rows_equal(
        quality.late_arrivals(raw), [("DEPOSIT", make_date(5), 4, 3, 2, 3)]
    )


def test_table_sizes_and_column_profile(raw):
    assert_rows_equal(quality.table_sizes(raw), [("DEPOSIT", 6, 2)])
    profile_df = (
        quality.column_profile(raw)
        .filter("column_name IN ('id', 'user_id', 'amount')")
        .drop("table_name")
    )
    assert_rows_equal(
        profile_df,
        [("id", 6, 0, 4, 2), ("user_id", 6, 1, 2, 4), ("amount", 6, 1, 4, 2)],
    )


def test_orphan_users_and_repairs(activities, known):
    assert_rows_equal(
        quality.orphan_users(activities(), known),
        [("Bo ", 1, make_timestamp(3), make_timestamp(3))],
    )
    assert_rows_equal(quality.orphan_repairs(activities(), known), [("Bo ", "bo", 1)])


def test_daily_volumes_reports_zero_counts_after_feed_stops(activities):
    fridays_df = quality.daily_volumes(activities()).filter(
        "event_name = 'withdrawal' AND dayofweek(event_date) = 6"
    )
    empty_fridays = [(0, 2 / weeks, 0.0) for weeks in range(1, 9)]
    assert_rows_equal(
        fridays_df.select("n_rows", "usual", "ratio"), [(2, None, None), *empty_fridays]
    )
    trailing_days_df = quality.daily_volumes(
        activities(), as_of=date(2020, 3, 3)
    ).filter("event_date > '2020-03-01'")
    assert_rows_equal(trailing_days_df.select("n_rows"), [(0,)] * 6)


def test_dimension_name_quality_checks(activities, frame):
    members_df = frame(
        "dim_name string, member_name string",
        [("currency", "mxn"), ("interface", "btc")],
    )
    unresolved_df = quality.unresolved_names(activities(), members_df).filter(
        "dim_name = 'currency'"
    )
    assert_rows_equal(
        unresolved_df,
        [
            ("currency", "btc", 1, make_timestamp(1, month=3)),
            ("currency", "MXN", 1, make_timestamp(3)),
        ],
    )
    assert_rows_equal(
        quality.name_variants(activities()), [("currency", "MXN", "mxn", 1)]
    )
    assert_rows_equal(
        quality.one_sided_members(activities("deposit"), activities("withdrawal")),
        [
            ("currency", "btc", "deposit"),
            ("currency", "MXN", "withdrawal"),
            ("tx_status", "failed", "deposit"),
        ],
    )


def test_daily_currency_flows(transactions):
    flows_df = (
        money.daily_currency_flows(transactions)
        .filter("currency = 'mxn'")
        .drop("currency")
    )
    assert_rows_equal(
        flows_df, [(make_date(1), 55, 0, 55, 55), (make_date(3), 0, 12, -12, 43)]
    )


def test_positions_and_overdrafts(transactions):
    positions_df = money.running_net_position(transactions).select("id", "net_position")
    assert_rows_equal(positions_df, [(0, 10), (3, -2), (4, 4), (5, 45), (7, -1)])
    assert_rows_equal(
        money.overdrawn_positions(transactions),
        [
            ("ana", "mxn", make_timestamp(3), 1, -2),
            ("Bo ", "MXN", make_timestamp(3), 1, -1),
        ],
    )


def test_withdrawal_cube(activities):
    cube_df = money.withdrawal_cube(activities("withdrawal").replace("MXN", "mxn"))
    totals = {"app": (1, 1, 12), "web": (1, 1, 1), None: (2, 2, 13)}
    grouping_keys = [
        (month, interface, status)
        for month in (JANUARY, None)
        for interface in totals
        for status in ("complete", None)
    ]
    assert_rows_equal(
        cube_df, [("mxn", *key, *totals[key[1]]) for key in grouping_keys]
    )


def test_top_and_frequent_depositors(activities):
    top_depositors_df = money.top_depositors(activities("deposit"), places=1)
    assert_rows_equal(
        top_depositors_df,
        [("mxn", JANUARY, 1, "bo", 45, 0.75), ("btc", MARCH, 1, "ana", 4, 1.0)],
    )
    assert_rows_equal(
        money.frequent_depositor_since(activities("deposit"), 1),
        [("ana", make_timestamp(1, 8), make_timestamp(1, 9, 30), 2, 3)],
    )


def test_dormant_funded_users(activities):
    assert_rows_equal(
        money.dormant_funded_users(activities(), MARCH, idle_days=57),
        [("bo", "mxn", 45, make_timestamp(3), 58)],
    )
    assert money.dormant_funded_users(activities(), MARCH, idle_days=58).isEmpty()


def test_currency_conversion_uses_latest_known_mid_price(transactions, frame):
    quotes = [
        (1, "btc_mxn", make_timestamp(9), 1.0, 3.0),
        (2, "btc_mxn", make_timestamp(1, month=3), 9.0, 11.0),
        (3, "btc_mxn", make_timestamp(2, month=3), 0.0, 1.0),
    ]
    converted_df = money.convert_to_currency(
        transactions,
        frame(
            "seq long, book string, captured_at timestamp, bid double, ask double",
            quotes,
        ),
    )
    assert_rows_equal(
        converted_df.select("id", "value_mxn"),
        [(0, 10.0), (2, 5.0), (3, 12.0), (4, 40.0), (5, 45.0), (7, None)],
    )


def test_daily_kpis(activities):
    expected = [
        (make_date(1), 3, 0, 1, 2, 1, 1, 0),
        (make_date(3), 0, 2, 2, 2, 1, 0, 2),
        (MARCH, 1, 0, 0, 1, 0, 1, 0),
    ]
    assert_rows_equal(engagement.daily_kpis(activities()), expected)


def test_user_summary(activities, known):
    assert_rows_equal(
        engagement.user_summary(activities(), known),
        [
            ("ana", 3, 1, 1, 3, make_timestamp(1, 8), make_timestamp(1, 9), "mxn"),
            ("bo", 1, 0, 2, 2, make_timestamp(1, 8), make_timestamp(3), "mxn"),
            ("idle", 0, 0, 0, 0, None, None, None),
        ],
    )


def test_rolling_active_users(transactions):
    rolling_df = engagement.rolling_active_users(transactions, spans=(1, 3))
    expected = [
        (make_date(1), 2, 2),
        (make_date(2), 0, 2),
        (make_date(3), 2, 3),
        (make_date(4), 0, 2),
        (make_date(5), 0, 2),
        (MARCH, 1, 1),
    ]
    assert_rows_equal(rolling_df.filter("active_3d > 0"), expected)
    assert rolling_df.count() == 61


def test_cohort_retention(transactions):
    assert_rows_equal(
        engagement.cohort_retention(transactions),
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 2, 1, 0.5)],
    )


def test_activation_funnel_ignores_deposits_before_first_login(activities):
    expected = [
        (
            "ana",
            make_timestamp(1, 9),
            make_timestamp(1, 9, 30),
            make_timestamp(3),
            "withdrawal",
        ),
        ("bo", make_timestamp(3), None, None, "login"),
    ]
    assert_rows_equal(engagement.activation_funnel(activities()), expected)


def test_gap_equal_to_timeout_does_not_end_session(activities):
    sessions_df = engagement.activity_sessions(activities()).filter(
        "user_id = 'ana' AND session_start < '2020-01-02'"
    )
    assert_rows_equal(
        sessions_df,
        [
            ("ana", make_timestamp(1, 8), make_timestamp(1, 8), 0, 1, 0),
            ("ana", make_timestamp(1, 9), make_timestamp(1, 9, 30), 1, 1, 0),
        ],
    )


def test_login_types_and_heavy_users(activities):
    login_mix_df = engagement.login_type_mix(activities("login"))
    assert_rows_equal(
        login_mix_df,
        [(JANUARY, "login", 2, 1, 2 / 3), (JANUARY, "2falogin", 1, 1, 1 / 3)],
    )
    assert_rows_equal(
        engagement.heavy_login_users(activities("login"), min_share=0.5), [("bo", 2, 3)]
    )
