"""Test order book metrics against hand-computed values. All responses, including malformed ones, are synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from tallyhouse.market import depth, series
from tallyhouse.market.quotes import alerts, feed_health, quotes
from tallyhouse.sources import spread_files
from tests.comparing import assert_rows_equal

START_TIME = datetime(2020, 10, 12, 23, 59, 58)


def make_order_book_json(bids: list, asks: list) -> str:
    def format_levels(levels: list) -> list[dict]:
        return [
            dict(
                zip(
                    ("price", "amount"),
                    level if isinstance(level, tuple) else (level, 1),
                )
            )
            for level in levels
        ]

    return json.dumps(
        {"payload": {"bids": format_levels(bids), "asks": format_levels(asks)}}
    )


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture
def responses(frame):
    def make_responses_df(bodies: list, seconds: list | None = None):
        timed_bodies = zip(seconds or range(len(bodies)), bodies, strict=True)
        rows = [
            (seq, timestamp_at(offset), "btc_mxn", 200, body)
            for seq, (offset, body) in enumerate(timed_bodies)
        ]
        return frame(
            "seq bigint, captured_at timestamp, book string, status int, body string",
            rows,
        )

    return make_responses_df


def test_quotes_use_first_level_even_if_not_best_price(responses):
    assert_rows_equal(
        quotes(responses([make_order_book_json(["98", "99"], [100, 99.5])])).select(
            "bid", "ask", "spread"
        ),
        [(98, 100, 2)],
    )


def test_accepts_duplicate_json_keys(responses):
    assert_rows_equal(
        quotes(
            responses(
                ['{"note": 1, "note": 2, ' + make_order_book_json([99], [100])[1:]]
            )
        ).select("spread"),
        [(1,)],
    )


def test_invalid_responses_yield_no_quotes_and_report_failure_reason(responses):
    valid_body = make_order_book_json([99], [100])
    invalid_df = responses(
        [
            valid_body[:-1],
            valid_body + "x",
            "[]",
            None,
            make_order_book_json([], [1]),
            "{}",
            make_order_book_json([1], [0]),
            make_order_book_json(["NaN"], [1]),
        ]
    )
    assert quotes(invalid_df).isEmpty()
    outcomes_df = feed_health(invalid_df).groupBy("outcome").sum("n_responses")
    assert_rows_equal(
        outcomes_df, [("bad_json", 4), ("empty_side", 2), ("bad_price", 2)]
    )


def test_alert_requires_spread_strictly_above_threshold(responses):
    alerts_df = alerts(
        quotes(responses([make_order_book_json([99], [100])])), [0.5, 0.5, 1, 0.1]
    )
    assert_rows_equal(alerts_df.select("threshold"), [(0.1,), (0.5,)])


def test_depth_price_bounds_are_exact(responses):
    # In double precision, 1.005 * 19.0 is slightly less than 19.095.
    book = make_order_book_json(
        [("18.99", 1), ("18.905", 2), ("18.90499", 4)],
        [("19.01", 1), ("19.095", 8), ("19.09501", 16)],
    )
    assert_rows_equal(
        depth.depth_near_mid(responses([book])).select(
            "bid_depth", "ask_depth", "bid_share"
        ),
        [(3, 9, 0.25)],
    )


@pytest.mark.parametrize("exponent", ["", "e40", "e-30"])
def test_depth_price_bounds_support_arbitrary_precision(responses, exponent):
    bids = [("99.9", 1), ("99.4" + "9" * 45, 10), ("0099.50", 2)]
    asks = [("100.1", 1), ("100.5" + "0" * 45 + "1", 10), ("+100.4" + "9" * 45, 4)]
    book = make_order_book_json(
        *(
            [(price + exponent, amount) for price, amount in side]
            for side in (bids, asks)
        )
    )
    assert_rows_equal(
        depth.depth_near_mid(responses([book])).select("bid_depth", "ask_depth"),
        [(3, 5)],
    )


@pytest.mark.parametrize("trailing", [',"end of body"', ",0", ",0]", ",null]"])
def test_trailing_content_is_not_mistaken_for_end_of_body(responses, trailing):
    assert quotes(responses([make_order_book_json([99], [100]) + trailing])).isEmpty()


def test_market_buy_fills_lowest_asks_first(responses):
    books = [
        make_order_book_json([1], [(20, 10), (10, 4), (5, 0)]),
        make_order_book_json([1], [(10, 1)]),
        make_order_book_json([1], [(10, None)]),
    ]
    costs_df = depth.market_buy_cost(responses(books), budget=100).select(
        "spent", "bought", "average_price"
    )
    assert_rows_equal(costs_df, [(100, 7, 100 / 7), (10, 1, 10), (0, 0, None)])


def test_alert_episode_ends_on_narrow_spread_or_stale_quote_but_not_failed_response(
    responses,
):
    wide_book = make_order_book_json([99], [100])
    narrow_book = make_order_book_json([99.5], [100])
    feed_df = responses(
        [wide_book, "", wide_book, narrow_book, wide_book, wide_book],
        seconds=[0, 1, 5, 6, 6, 11.000001],
    )
    episodes_df = series.alert_episodes(quotes(feed_df)).select(
        "first_seq", "ended_at", "n_quotes"
    )
    assert_rows_equal(
        episodes_df,
        [
            (0, timestamp_at(5), 2),
            (4, timestamp_at(6), 1),
            (5, timestamp_at(11.000001), 1),
        ],
    )


def test_feed_gaps_count_failed_responses_within_gap(responses):
    valid_body = make_order_book_json([99], [100])
    feed_df = responses(
        ["", valid_body, valid_body, "", "", "", valid_body, ""],
        seconds=[-9, 0, 5, 5, 7, 7, 11, 30],
    )
    assert_rows_equal(
        series.feed_gaps(feed_df),
        [("btc_mxn", timestamp_at(5), timestamp_at(11), 6, 2)],
    )


def test_backfill_overwrites_only_affected_day_partitions(spark, responses, tmp_path):
    output_dir = str(tmp_path / "spreads")
    sink = spread_files.SpreadFiles(spark, output_dir)
    sink.rebuild(
        quotes(
            responses([make_order_book_json([99], [100])] * 3, seconds=[0.000001, 2, 3])
        ),
        ["btc_mxn"],
    )
    sink.rebuild(
        quotes(responses([make_order_book_json([98], [100])], seconds=[4])), ["btc_mxn"]
    )
    records_df = spread_files.read_days(spark, output_dir)
    assert_rows_equal(
        records_df.select("orderbook_timestamp", "bid"),
        [(timestamp_at(1e-6), 99), (timestamp_at(4), 98)],
    )
    [path] = (tmp_path / "spreads" / "day_key=2020-10-13").glob("*.json")
    expected_fields = {"book": "btc_mxn", "bid": 98, "ask": 100, "spread": 2}
    assert (
        json.loads(path.read_text())
        == {"orderbook_timestamp": "2020-10-13T00:00:02.000000"} | expected_fields
    )
