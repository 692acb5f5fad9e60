import csv
import io
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.order_book import finite_number, spread_percent
from tallyhouse.schemas import BIGINT
from tests.comparing import assert_rows_equal


def assert_function_outputs(frame, column_fn, cases: dict) -> None:
    input_df = frame("text string", [(text,) for text in cases])
    assert_rows_equal(
        input_df.withColumn("result", column_fn(F.col("text"))), list(cases.items())
    )


def test_to_utc_converts_offsets_and_treats_naive_timestamps_as_utc(frame):
    cases = {
        "2020-02-10 20:00:00-06:00": datetime(2020, 2, 11, 2),
        "2020-02-10T00:00:00.000001+05:30": datetime(2020, 2, 9, 18, 30, 0, 1),
        "2020-02-10T00:00:00.5Z": datetime(2020, 2, 10, 0, 0, 0, 500_000),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-02-30 10:15:00": None,
        "2020-02-10": None,
        "now": None,
    }
    assert_function_outputs(frame, dates.to_utc, cases)


def test_calendar_functions_use_utc_before_and_after_epoch(frame):
    df = frame(
        "at timestamp",
        [
            (datetime(2020, 3, 1),),
            (datetime(1969, 12, 31, 23, 59, 59, 999_999),),
            (None,),
        ],
    )
    date_cols = [
        dates.utc_date("at"),
        dates.utc_month("at"),
        dates.utc_hour("at"),
        dates.time_bucket_start("at", 600),
    ]
    assert_rows_equal(
        df.select(*date_cols, dates.format_iso_timestamp("at")),
        [
            (
                date(2020, 3, 1),
                date(2020, 3, 1),
                0,
                datetime(2020, 3, 1),
                "2020-03-01T00:00:00.000000",
            ),
            (
                date(1969, 12, 31),
                date(1969, 12, 1),
                23,
                datetime(1969, 12, 31, 23, 50),
                "1969-12-31T23:59:59.999999",
            ),
            (None,) * 5,
        ],
    )


def test_within_days_includes_entire_start_and_end_days(frame):
    in_range = [(datetime(2020, 1, 1),), (datetime(2020, 1, 2, 23, 59, 59, 999_999),)]
    out_of_range = [
        (datetime(2019, 12, 31, 23, 59, 59, 999_999),),
        (datetime(2020, 1, 3),),
        (None,),
    ]
    df = frame("at timestamp", in_range + out_of_range)
    assert_rows_equal(
        df.filter(dates.within_days("at", date(2020, 1, 1), date(2020, 1, 2))), in_range
    )


def test_finite_number(frame):
    invalid_cases = dict.fromkeys(["NaN", "inf", "1e999", "5d", "0x1p3", "n/a", ""])
    assert_function_outputs(
        frame,
        finite_number,
        {"19.98": 19.98, "1.0E7": 1e7, "-.5": -0.5} | invalid_cases,
    )


def test_spread_is_a_percentage_of_the_ask(frame):
    cases = [
        (99.0, 100.0, 1.0),
        (100.0, 100.0, 0.0),
        (101.0, 100.0, -1.0),
        (1.0, 0.0, None),
    ]
    prices_df = frame("bid double, ask double", [case[:2] for case in cases])
    assert_rows_equal(
        prices_df.withColumn("spread", spread_percent("bid", "ask")), cases
    )
