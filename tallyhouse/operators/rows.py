"""Operators that filter or deduplicate rows, or replace values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallyhouse.functions.naming import quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in the column ``place``.

    Spark applies this limit in every task before the shuffle (a partial ``WindowGroupLimit``, for ``n`` up to
    1,000), so each task shuffles at most ``n`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(
        f"{quoted(place)} <= {n:d}"
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Keep the row with the lowest ``order_col``, a unique column, for each key. Null keys are treated as one key.

    Each task drops its duplicates before the shuffle, so heavily duplicated keys do not cause skew.
    """
    return top_n_per_key(df, keys, [quoted(order_col)], 1, place="_copy").drop("_copy")


def deduplicate_and_filter(
    df: DataFrame, keys: Sequence[str], condition: Column, order_col: str = "seq"
) -> DataFrame:
    """Return the same result as `deduplicate` followed by a filter, while shuffling less data.

    Rows that fail the condition only suppress later duplicates, so just their keys and ``order_col`` are shuffled.
    """
    required_columns = {name.lower() for name in (*keys, order_col)}
    select_exprs = [
        (
            quoted(name)
            if name.lower() in required_columns
            else f"if(_passes, {quoted(name)}, NULL) AS {quoted(name)}"
        )
        for name in df.columns
    ]
    masked_df = df.withColumn("_passes", condition).selectExpr(*select_exprs, "_passes")
    return deduplicate(masked_df, keys, order_col).filter("_passes").drop("_passes")


def filter_allowed_values(df: DataFrame, column: str, allowed: Collection) -> DataFrame:
    """Keep the rows whose value in ``column`` is exactly one of ``allowed``. Nulls are dropped."""
    return df.filter(F.col(quoted(column)).isin(*allowed))


def drop_negatives(
    df: DataFrame, column: str, drop_incomplete: bool = True
) -> DataFrame:
    """Keep the rows with a non-negative value in ``column`` and, by default, no null or NaN in any column."""
    has_missing = any_missing_predicate(df, df.columns if drop_incomplete else [column])
    return df.filter(f"{quoted(column)} >= 0 AND NOT ({has_missing})")


def any_missing_predicate(df: DataFrame, columns: Collection[str]) -> str:
    """Build a SQL predicate that is true if any of ``columns`` is null or NaN."""
    float_columns = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    predicates = [f"{quoted(name)} IS NULL" for name in columns]
    predicates += [
        f"isnan({quoted(name)})" for name in columns if name.lower() in float_columns
    ]
    return " OR ".join(predicates) or "false"


def fill_nulls_with_zero(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Fill nulls with 0 in numeric columns and ``"0"`` in string columns; other types keep their nulls."""
    selected_schema = (
        df.schema if columns is None else df.selectExpr(*map(quoted, columns)).schema
    )
    fill_values = {
        quoted(field.name): "0" if isinstance(field.dataType, StringType) else 0
        for field in selected_schema
        if isinstance(field.dataType, NumericType | StringType)
    }
    return df.fillna(fill_values) if fill_values else df


def zero_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace 0 with null in the given columns, or in all numeric columns by default."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, 0)") for name in columns}
    )


def replace_values(df: DataFrame, replacements: Mapping[str, Mapping]) -> DataFrame:
    """Replace values using ``{column: {old: new}}``. Only whole values match, and each is replaced at most once."""
    for column, value_map in replacements.items():
        if value_map:
            df = df.replace(dict(value_map), subset=[quoted(column)])
    return df
