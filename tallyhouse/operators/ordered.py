"""Running totals and forward fills over ordered rows, with support for skewed keys.

A window partitioned by key sends all rows of a key to one task, which does not scale under skew. Skewed keys are
instead range-partitioned by key *and* sort order into roughly equal ranges, so each spans many tasks and only one
summary row per range is exchanged between them.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.sizing import (
    find_skewed_keys,
    key_hash,
    get_shuffle_partitions,
)
from tallyhouse.scratch import materialize

Order = Sequence[str | Column]


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running columns, partitioned by ``keys`` and ordered by ``order_by``.

    Each entry of ``totals`` becomes the cumulative sum of its expression, including the current row. Each entry of
    ``previous`` becomes the last non-null value of its expression in the preceding rows.

    End ``order_by`` with a unique column, as tied rows cannot be split across ranges. ``df`` is evaluated once.
    """
    totals, previous = totals or {}, previous or {}
    df = df.withColumns({**totals, **previous})
    if not keys:
        single_key_df = materialize(df.withColumn("_all", F.lit(True)), "ordered")
        return _accumulate_in_ranges(
            single_key_df, ["_all"], order_by, totals, previous
        ).drop("_all")
    materialized = materialize(df, "ordered")
    skewed_hashes = [
        row._key_hash for row in find_skewed_keys(materialized, keys).collect()
    ]
    if not skewed_hashes:
        return _accumulate(materialized, keys, order_by, totals, previous)
    is_skewed = key_hash(keys).isin(skewed_hashes)
    non_skewed_df = _accumulate(
        materialized.filter(~is_skewed), keys, order_by, totals, previous
    )
    return non_skewed_df.unionByName(
        _accumulate_in_ranges(
            materialized.filter(is_skewed), keys, order_by, totals, previous
        )
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Collection[str],
    previous: Collection[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.sum(name).over(cumulative_frame) for name in totals}
        | {
            name: F.last(name, ignorenulls=True).over(preceding_frame)
            for name in previous
        }
    )


def _accumulate_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Collection[str],
    previous: Collection[str],
) -> DataFrame:
    # Range boundaries are non-deterministic, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        ),
        "ranges",
    )
    with_carry_forward = partitioned.unionByName(
        _build_carry_forward_rows(partitioned, keys, totals, previous),
        allowMissingColumns=True,
    )
    # Hash partitioning would put several ranges into one task and leave other tasks empty.
    repartitioned = with_carry_forward.repartitionById(
        get_shuffle_partitions(df), "_range"
    )
    accumulated = _accumulate(
        repartitioned,
        [*keys, "_range"],
        [F.asc_nulls_first("_place")],
        totals,
        previous,
    )
    return accumulated.filter("_place IS NOT NULL").drop("_range", "_place")


def _build_carry_forward_rows(
    partitioned: DataFrame,
    keys: Sequence[str],
    totals: Collection[str],
    previous: Collection[str],
) -> DataFrame:
    """Build one row for each range after a key's first, holding the running values from the preceding ranges."""
    range_summaries = partitioned.groupBy(*keys, "_range").agg(
        *named_exprs(**{name: f"sum({name})" for name in totals}),
        *named_exprs(
            **{
                name: f"max_by({name}, if({name} IS NULL, NULL, _place))"
                for name in previous
            }
        ),
    )
    preceding_frame = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        range_summaries.withColumns(
            {name: F.sum(name).over(preceding_frame) for name in totals}
            | {
                name: F.last(name, ignorenulls=True).over(preceding_frame)
                for name in previous
            }
            | {"_earlier_ranges": F.count("_range").over(preceding_frame)}
        )
        .filter("_earlier_ranges > 0")
        .drop("_earlier_ranges")
    )
