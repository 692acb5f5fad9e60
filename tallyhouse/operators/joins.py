"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.sizing import find_skewed_keys, is_broadcastable, key_hash


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    matches: str | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table of any size that has one row per key.

    The lookup is broadcast if it passes `is_broadcastable`. Otherwise skewed keys are salted: their rows are
    distributed by the hash of ``spread_by``, a column that varies within a key, and their lookup row is replicated
    for each salt value. Rows with a null key never match and are distributed across all tasks.

    Detecting skew takes an extra pass over ``df``, or over ``counted_in``, a cheaper table with the same keys.
    To skip that pass, set ``matches`` to a lookup column holding the approximate row count for each key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how}")
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    skewed_keys = F.broadcast(
        find_skewed_keys(lookup, keys, matches)
        if matches
        else find_skewed_keys(counted_in or df, keys)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side_df.withColumn("_key_hash", key_hash(keys)).join(
            skewed_keys, "_key_hash", "left"
        )
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key_hash", "_shares"
        )

    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    hash_expr = f"xxhash64({spread_by})"
    salted_df = add_salt(
        df, f"if({has_null_key}, {hash_expr}, pmod({hash_expr}, nvl(_shares, 1)))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_shares, 1) - 1))")
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def deduplicate_against_history(
    candidates: DataFrame, history: DataFrame, key: str, order_col: str = "seq"
) -> DataFrame:
    """Keep the ``candidates``, a materialized subset of ``history``, with their key's lowest ``order_col`` in history.

    Null keys are treated as one key. Only those two columns are read from ``history``. If the candidates can be
    broadcast, the history is filtered without a shuffle; otherwise each task pre-aggregates it to one row per key.
    """
    occurrences = history.select(*named_exprs(_key=key, _first=order_col))
    if is_broadcastable(candidates):
        occurrences = occurrences.join(
            F.broadcast(candidates.select(key)), F.expr(f"_key <=> {key}"), "left_semi"
        )
    first_occurrences = (
        occurrences.groupBy("_key")
        .agg(F.min("_first").alias(order_col))
        .select(order_col)
    )
    return candidates.join(
        (
            F.broadcast(first_occurrences)
            if is_broadcastable(candidates)
            else first_occurrences
        ),
        order_col,
        "left_semi",
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tie_break: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time, or to nulls if none.

    Timestamp ties are resolved by the highest ``tie_break``, an integer column that is not returned.
    Null keys and timestamps never match. To avoid generating row pairs, both sides are unioned and the right
    values are forward-filled in time order.
    """
    value_cols = [
        quoted(name) for name in right.columns if name not in (*keys, tie_break)
    ]
    tagged_right = right.dropna(subset=[*keys, right_time_col]).select(
        *keys,
        *named_exprs(
            _time=right_time_col,
            _asks="false",
            _tie=tie_break,
            _match=f"struct({', '.join(value_cols)})",
        ),
    )
    row_hash = f"xxhash64({', '.join(map(quoted, left.columns))})"
    tagged_left = left.select(
        "*", *named_exprs(_time=left_time_col, _asks="true", _tie=row_hash)
    )
    filled = add_running_columns(
        union_all([tagged_left, tagged_right]),
        keys,
        ["_time", "_asks", "_tie"],
        previous={"_match": F.col("_match")},
    )
    return filled.filter("_asks").selectExpr(*map(quoted, left.columns), "_match.*")
