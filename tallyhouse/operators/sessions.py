"""Gap-based sessionization that scales to skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_SECOND, time_bucket
from tallyhouse.functions.naming import named_exprs


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Group each key's rows into sessions, starting a new one after a gap of more than ``gap_seconds``.

    Returns the keys, ``session_start``, ``session_end`` and the measures. Each measure pairs an aggregate function
    (``sum``, ``min`` or ``max``) with the SQL expression to aggregate. Rows with a null timestamp are dropped.

    Rows are pre-aggregated into time buckets of ``gap_seconds``, which is safe because a bucket is too short to
    contain a session gap. Each window partition then holds at most one row per bucket, however skewed the key is.
    """
    buckets_df = (
        df.filter(f"{time_col} IS NOT NULL")
        .groupBy(*keys, time_bucket(time_col, gap_seconds).alias("_cell"))
        .agg(
            *named_exprs(
                session_start=f"min({time_col})", session_end=f"max({time_col})"
            ),
            *named_exprs(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in measures.items()
                }
            ),
        )
    )
    window_spec = Window.partitionBy(*keys).orderBy("_cell")
    gap_micros = F.unix_micros("session_start") - F.unix_micros(
        F.lag("session_end").over(window_spec)
    )
    return (
        buckets_df.withColumn("_opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("_session", F.count_if("_opens").over(window_spec))
        .groupBy(*keys, "_session")
        .agg(
            *named_exprs(
                session_start="min(session_start)", session_end="max(session_end)"
            ),
            *named_exprs(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in measures.items()
                }
            ),
        )
        .drop("_session")
    )
