"""Set operations. Columns are matched by name, and comparisons are null-safe."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators.columns import with_constant_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with `union_all`, recording each row's source name in ``label_col``."""
    return union_all(
        with_constant_column(df, label_col, name) for name, df in dfs.items()
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames and remove duplicate rows."""
    return union_all(dfs).distinct()


def find_exclusive_rows(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the distinct rows found in exactly one DataFrame, with that DataFrame's name in ``label_col``."""
    labeled_df = union_with_label(dfs, "_frame")
    value_cols = [quoted(name) for name in labeled_df.columns if name != "_frame"]
    return (
        labeled_df.distinct()
        .groupBy(*value_cols)
        .agg(*named_exprs(_frames="count(*)", **{label_col: "min(_frame)"}))
        .filter("_frames = 1")
        .drop("_frames")
    )


def find_missing_rows(candidates_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the distinct candidate rows missing from ``reference_df``, comparing only the candidates' columns."""
    return candidates_df.subtract(
        reference_df.selectExpr(*map(quoted, candidates_df.columns))
    )
