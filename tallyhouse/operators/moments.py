"""Rolling mean and standard deviation over a trailing time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_SECOND, time_bucket
from tallyhouse.functions.naming import named_exprs


def trailing_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, seconds: int
) -> DataFrame:
    """Compute statistics of ``value_col`` over ``[t - seconds, t)`` for each key and distinct timestamp ``t``.

    Returns the keys, ``time_col``, and the count ``n``, ``mean`` and sample standard deviation ``std``.

    Time is split into buckets as long as the window, so each window is the tail of one bucket plus the head of the
    next. Both are expanding frames, which take linear time, whereas a sliding frame would re-aggregate the whole
    window for every row. Rows are pre-aggregated by timestamp, and a task needs only two buckets of timestamps.
    """
    timestamp_stats = df.groupBy(*keys, time_col).agg(
        *named_exprs(
            _n=f"count({value_col})",
            _mean=f"avg({value_col})",
            _squares=f"var_pop({value_col}) * count({value_col})",
        )
    )
    with_offsets = timestamp_stats.selectExpr(
        "*",
        f"pmod(unix_micros({time_col}), {seconds * MICROS_PER_SECOND:d}) AS _offset",
        "explode(array(0, 1)) AS _behind",
    )
    bucket_window = Window.partitionBy(*keys, "_cell")
    return (
        with_offsets.withColumn(
            "_cell", time_bucket(time_col, seconds) + F.col("_behind")
        )
        .transform(
            _add_partial_moments,
            "head",
            F.expr("_behind = 0"),
            bucket_window.orderBy("_offset"),
            end=-1,
        )
        .transform(
            _add_partial_moments,
            "tail",
            F.expr("_behind = 1"),
            bucket_window.orderBy(F.desc("_offset")),
            end=Window.currentRow,
        )
        .filter("_behind = 0")
        .selectExpr(
            "*",
            "head_n + tail_n AS n",
            "pow(head_mean - tail_mean, 2) * head_n * tail_n AS _apart",
        )
        .select(
            *keys,
            time_col,
            "n",
            *named_exprs(
                mean="try_divide(head_n * head_mean + tail_n * tail_mean, n)",
                std="if(n > 1, sqrt(greatest(head_squares + tail_squares + _apart / n, 0) / (n - 1)), NULL)",
            ),
        )
    )


def _add_partial_moments(
    placed: DataFrame, part: str, belongs: Column, order: WindowSpec, end: int
) -> DataFrame:
    """Add the count, mean and sum of squared deviations for the window's head or tail; all are 0 if it is empty.

    Values are shifted by the part's first value to preserve precision for small deviations among large values.
    """
    frame = order.rangeBetween(Window.unboundedPreceding, end)
    masked_mean = F.when(belongs, F.col("_mean"))
    terms = {
        "_count": "nvl2(_delta, _n, 0)",
        "_sum": "_n * _delta",
        "_sum2": "_squares + _n * _delta * _delta",
    }
    return (
        placed.withColumn("_origin", F.first(masked_mean, ignorenulls=True).over(order))
        .withColumn("_delta", masked_mean - F.col("_origin"))
        .withColumns(
            {name: F.expr(f"sum({term})").over(frame) for name, term in terms.items()}
        )
        .selectExpr(
            "*",
            f"nvl(_count, 0) AS {part}_n",
            f"nvl(_origin + try_divide(_sum, _count), 0) AS {part}_mean",
            f"nvl(_sum2 - try_divide(_sum * _sum, _count), 0) AS {part}_squares",
        )
    )
