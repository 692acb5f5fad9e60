from datetime import datetime

from tallyhouse.operators.columns import (
    conform_to_schema,
    rename_columns,
    with_constant_column,
    uppercase_columns,
)
from tallyhouse.operators.rows import (
    drop_negatives,
    fill_nulls_with_zero,
    filter_allowed_values,
    deduplicate,
    replace_values,
    zero_to_null,
)
from tallyhouse.operators.sets import (
    find_exclusive_rows,
    find_missing_rows,
    union_all,
    union_distinct,
)
from tallyhouse.schemas import BIGINT, STRING, struct
from tests.comparing import assert_rows_equal

NAN = float("nan")


def test_deduplicate_keeps_lowest_seq_and_groups_null_keys(frame):
    df = frame(
        "seq int, `the.id` int, note string",
        [(9, 1, "b"), (2, 1, None), (5, None, "d"), (4, None, "c")],
    )
    assert_rows_equal(deduplicate(df, ["the.id"]), [(2, 1, None), (4, None, "c")])


def test_filter_allowed_values_requires_exact_match(frame):
    df = frame("name string", [("login",), ("LOGIN",), ("login ",), (None,)])
    assert_rows_equal(filter_allowed_values(df, "name", ["login"]), [("login",)])
    assert_rows_equal(filter_allowed_values(df, "name", []), [])


def test_drop_negatives_treats_nan_as_missing(frame):
    df = frame(
        "amount double, note string",
        [(0.0, ""), (1.0, None), (-1.0, "a"), (NAN, "b"), (None, "c")],
    )
    assert_rows_equal(drop_negatives(df, "amount"), [(0.0, "")])
    assert_rows_equal(
        drop_negatives(df, "amount", drop_incomplete=False), [(0.0, ""), (1.0, None)]
    )


def test_fill_nulls_with_zero_fills_numbers_and_strings_but_not_timestamps(frame):
    schema = "`a.b` bigint, x double, note string, at timestamp"
    df = frame(schema, [(None, NAN, None, None), (2**62 + 1, 2.0, "", None)])
    assert_rows_equal(
        fill_nulls_with_zero(df), [(0, 0.0, "0", None), (2**62 + 1, 2.0, "", None)]
    )
    assert_rows_equal(
        fill_nulls_with_zero(df, ["x"]),
        [(None, 0.0, None, None), (2**62 + 1, 2.0, "", None)],
    )


def test_zero_to_null_only_affects_numeric_columns(frame):
    epoch = datetime(1970, 1, 1)
    df = frame("n int, x double, note string, at timestamp", [(0, 0.5, "0", epoch)])
    assert_rows_equal(zero_to_null(df), [(None, 0.5, "0", epoch)])


def test_replace_values_applies_per_column_without_chaining(frame):
    df = frame("x string, y string", [("a", "a"), ("b", "b"), ("A", None), (None, "c")])
    replaced_df = replace_values(df, {"x": {"a": "b", "b": "c"}, "y": {}})
    assert_rows_equal(replaced_df, [("b", "a"), ("c", "b"), ("A", None), (None, "c")])


def test_rename_columns_can_swap_names(frame):
    swapped_df = rename_columns(
        frame("a int, b int", [(1, 2)]), {"a": "b", "b": "a", "z": "y"}
    )
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


def test_with_constant_column_overwrites_and_uppercase_columns_preserves_values(frame):
    df = uppercase_columns(
        with_constant_column(
            frame("kind string, note string", [("old", "x")]), "kind", "new"
        )
    )
    assert df.first().asDict() == {"KIND": "new", "NOTE": "x"}


def test_conform_to_schema_selects_casts_and_fills_by_name(frame):
    df = conform_to_schema(
        frame("extra int, KEY int, user_id int", [(1, 2, 3)]),
        struct(user_id=STRING, key=BIGINT, note=STRING),
    )
    assert df.dtypes == [("user_id", "string"), ("key", "bigint"), ("note", "string")]
    assert_rows_equal(df, [("3", 2, None)])


def test_union_all_aligns_columns_by_name(frame):
    union_df = union_all(
        [frame("a int, b int", [(1, 2), (1, 2)]), frame("c int, a int", [(3, 4)])]
    )
    assert_rows_equal(union_df, [(1, 2, None), (1, 2, None), (4, None, 3)])


def test_set_operations_treat_nulls_as_equal(frame):
    left_df = frame("name string", [("mxn",), ("btc",), ("btc",), (None,)])
    right_df = frame("name string", [("mxn",), ("usd",), (None,)])
    assert_rows_equal(
        union_distinct([left_df, right_df]), [("btc",), ("mxn",), ("usd",), (None,)]
    )
    assert_rows_equal(
        find_exclusive_rows({"left": left_df, "right": right_df}, "side"),
        [("btc", "left"), ("usd", "right")],
    )
    assert_rows_equal(find_missing_rows(left_df, right_df), [("btc",)])
