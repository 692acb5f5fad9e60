"""Approximate quantiles from mergeable sketches, so no task has to hold or sort a whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.naming import named_exprs


def approx_tail_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_as: str,
    accuracy: int = 2_000,
) -> DataFrame:
    """Return each group's exact count and its ``p50``, ``p90`` and ``p99``, with rank error up to ``1 / accuracy``."""
    percentile_expr = (
        f"percentile_approx(double({value_col}), array(0.5, 0.9, 0.99), {accuracy:d})"
    )
    summary = df.groupBy(*keys).agg(
        *named_exprs(**{count_as: f"count({value_col})"}, _p=percentile_expr)
    )
    return summary.selectExpr(
        *keys, count_as, "_p[0] AS p50", "_p[1] AS p90", "_p[2] AS p99"
    )
