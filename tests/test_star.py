import csv
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.sources.csv_export import read_csv, write_csv
from tallyhouse.star import loading, questions
from tallyhouse.star.model import FACT_TABLE, USERS, Star, union_activities
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.comparing import assert_rows_equal
from tests.counters import counting

NOON = datetime(2020, 10, 12, 12)
MEMBERS_SCHEMA = "member_id bigint, dim_name string, member_name string"


@pytest.fixture
def activities(spark):
    def build_activities(*rows):
        schema = "event_name string, user_id string, currency string, amount int, event_timestamp string"
        return union_activities(
            [spark.createDataFrame([(*row[:4], f"{row[4]}Z") for row in rows], schema)]
        )

    return build_activities


def make_deposits(*currencies):
    return [("deposit", "ana", currency, 1, NOON) for currency in currencies]


@pytest.mark.parametrize("names_in_one_task", [1_000, 0])
def test_new_member_ids_continue_from_max_existing_id(
    frame, warehouse, activities, monkeypatch, names_in_one_task
):
    monkeypatch.setattr(loading, "MAX_NAMES_IN_ONE_TASK", names_in_one_task)
    existing_members = [
        (7, "currency", "mxn"),
        (3, "currency", "old"),
        (90, "tx_status", "x"),
    ]
    loading.seed_star(warehouse, frame(MEMBERS_SCHEMA, existing_members))
    incoming_df = activities(*make_deposits("usd", "btc", "mxn", "usd", None))
    loading.extend_dimensions(warehouse, incoming_df)
    assert loading.build_new_members(warehouse, incoming_df) == {}
    assert_rows_equal(
        warehouse.star("CURRENCY_DIM").read(),
        [(3, "old"), (7, "mxn"), (8, "btc"), (9, "usd")],
    )
    assert_rows_equal(warehouse.star("EVENT_NAME_DIM").read(), [(1, "deposit")])


def test_new_member_ids_are_positive_regardless_of_existing_ids(
    frame, warehouse, activities
):
    assert loading.build_new_members(warehouse, activities()) == {}
    existing_members = [
        (-4, "currency", "mxn"),
        (None, "currency", "usd"),
        (5, "event_name", None),
        (5, "event_name", None),
    ]
    loading.seed_star(warehouse, frame(MEMBERS_SCHEMA, existing_members))
    new_members = loading.build_new_members(
        warehouse, activities(*make_deposits("btc", "mxn", None))
    )
    assert new_members.keys() == {"CURRENCY_DIM", "EVENT_NAME_DIM"}
    assert_rows_equal(new_members["CURRENCY_DIM"], [(1, "btc"), (2, "usd")])
    assert_rows_equal(new_members["EVENT_NAME_DIM"], [(6, "deposit")])


def test_build_new_members_uses_one_shuffle(spark, warehouse, activities):
    with counting(spark) as metrics:
        assert (
            len(
                loading.build_new_members(
                    warehouse, activities(*make_deposits("btc", "mxn"))
                )
            )
            == 2
        )
    assert metrics["stages"] == 2


def test_seed_star_does_not_overwrite_existing_dimensions(frame, warehouse, activities):
    loading.extend_dimensions(warehouse, activities(*make_deposits("btc")))
    loading.seed_star(warehouse, frame(MEMBERS_SCHEMA, [(1, "currency", "mxn")]))
    assert_rows_equal(warehouse.star("CURRENCY_DIM").read(), [(1, "btc")])


def test_duplicate_member_names_do_not_duplicate_facts(frame, warehouse, activities):
    loading.seed_star(
        warehouse,
        frame(MEMBERS_SCHEMA, [(4, "currency", "mxn"), (2, "currency", "mxn")]),
    )
    loading.load_activities(warehouse, activities(*make_deposits("mxn")), "1")
    assert_rows_equal(
        Star.read(warehouse).named_facts().select("currency_id", "currency_name"),
        [(2, "mxn")],
    )


def test_insert_new_users_skips_duplicates(frame, warehouse):
    for user_ids in (["ana", "ana", None], ["ana", "Ana", "ana "], ["Ana"]):
        loading.insert_new_users(
            warehouse, frame("user_id string", [(user_id,) for user_id in user_ids])
        )
    assert_rows_equal(warehouse.star(USERS).read(), [("ana",), ("Ana",), ("ana ",)])


def test_load_facts_fails_on_unknown_dimension_member(warehouse, activities):
    loading.extend_dimensions(warehouse, activities(*make_deposits("mxn")))
    facts_df = loading.load_facts(
        warehouse, activities(*make_deposits("mxn", None)), "1"
    )
    assert_rows_equal(facts_df.select("currency_id"), [(1,), (None,)])
    with pytest.raises(Exception, match="CURRENCY_DIM has no id for doge"):
        loading.load_facts(warehouse, activities(*make_deposits("doge")), "2")


def test_validate_foreign_keys_detects_orphan_key(warehouse, activities):
    loading.load_activities(warehouse, activities(*make_deposits("mxn")), "1")
    star = Star.read(warehouse)
    loading.validate_foreign_keys(star.tables[FACT_TABLE], star)
    with pytest.raises(loading.IntegrityError, match="currency dimension has no id 5"):
        loading.validate_foreign_keys(
            star.tables[FACT_TABLE].replace(1, 5, "CURRENCY_ID"), star
        )


def test_reload_overwrites_only_facts_with_same_load_id(warehouse, activities):
    loading.load_activities(warehouse, activities(*make_deposits("mxn")), "1")
    loading.load_activities(
        warehouse, activities(("deposit", "bo", "btc", 2, datetime(2021, 1, 1))), "2"
    )
    loading.load_activities(
        warehouse, activities(("deposit", "bo", "btc", 3, NOON)), "2"
    )
    assert_rows_equal(
        Star.read(warehouse).tables[FACT_TABLE].select("load_id", "amount"),
        [("1", 1), ("2", 3)],
    )


@pytest.mark.parametrize("load_id", ["", "../1", "1/..", "a=b"])
def test_load_facts_rejects_path_unsafe_load_id(warehouse, activities, load_id):
    with pytest.raises(ValueError, match="no plain load id"):
        loading.load_facts(warehouse, activities(), load_id)


def test_star_queries_apply_parameters_and_sort_results(warehouse, activities):
    day = NOON.date()
    month_end = datetime(2020, 10, 31, 23, 59, 59, 999_999)
    rows = [("deposit", "ana", "mxn", 1, NOON)] * 5 + [
        ("deposit", "bo", "usd", 2, NOON)
    ] * 6
    rows += [
        ("login", "ana", None, None, NOON),
        *[("login", "cy", None, None, month_end)] * 2,
    ]
    loading.load_activities(
        warehouse,
        activities(*rows, ("deposit", "ana", "btc", 1, datetime(2020, 11, 1))),
        "1",
    )
    star = Star.read(warehouse)
    assert questions.frequent_depositors(star, day).collect() == [("bo", 6)]
    assert questions.frequent_depositors(star, day, more_than=4).collect() == [
        ("bo", 6),
        ("ana", 5),
    ]
    assert questions.frequent_actors(star, day).collect() == [("ana", 6), ("bo", 6)]
    assert [row.user_id for row in questions.last_login(star).collect()] == [
        "cy",
        "ana",
    ]
    assert questions.logins_between(star, day, month_end.date()).collect() == [
        ("cy", 2),
        ("ana", 1),
    ]
    assert questions.deposit_total_by_currency(star, day).collect() == [
        ("usd", 12),
        ("mxn", 5),
    ]
    assert questions.deposit_total_by_currency(star, day, "mxn").collect() == [
        ("mxn", 5)
    ]
    assert questions.active_users_on_day(star, date(1999, 1, 1)).collect() == [(0,)]


@pytest.mark.parametrize(
    "columns", [["text"], ["text", "amount", "at"], ["at", "text"]]
)
def test_csv_round_trip_is_lossless(frame, tmp_path, columns):
    texts = [*EDGE_CASE_STRINGS, '""', "\t", "\r", "end\n", "a\0b", "\\N", "﻿x", "text"]
    values = (
        Decimal("99999999999999999999.00000001"),
        datetime(2020, 11, 1, 4, 0, 0, 1),
    )
    df = frame(
        "text string, amount decimal(28,8), at timestamp",
        [(text, *values) for text in texts],
    )
    if len(columns) > 1:
        df = df.union(
            frame(
                "text string, amount decimal(28,8), at timestamp",
                [(None, Decimal(0), None)],
            )
        )
    df = df.select(*columns)
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(read_csv(df.sparkSession, str(tmp_path / "out"), df.schema), df)


def test_csv_export_is_readable_by_standard_parser(frame, tmp_path):
    df = frame(
        "NAME string, AMOUNT decimal(28,8)", [(' web, "beta" \\', Decimal("1e-8"))]
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    [path] = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["NAME", "AMOUNT"],
        [' web, "beta" \\', "0.00000001"],
    ]
