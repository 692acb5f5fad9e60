"""Merge misspelled dimension members into their canonical members without rereading the source data.

A merged member keeps its row and id, so existing references stay valid. Each merge is recorded in a separate
table, which is used to remap both existing facts and those of future loads to the target id.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.schemas import STRING, struct
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star import loading
from tallyhouse.star.model import DIMENSIONS, FACT_TABLE, SCHEMAS


def merge_members(warehouse: Warehouse, rules: Mapping[str, Mapping[str, str]]) -> None:
    """Apply merge rules of the form ``{dimension: {old name: target name}}``. Names must match exactly.

    A rule is skipped if its old name is not in the dimension; otherwise its target is inserted if missing. Only fact
    partitions containing a merged id are rewritten. An interrupted merge is completed by rerunning it or by the next
    load. Rules that form a cycle or give an already merged member a different target raise `ValueError`.
    """
    spark = warehouse.spark
    dim_names = [dimension.name for dimension in DIMENSIONS]
    if unknown_dims := rules.keys() - dim_names:
        raise ValueError(f"There is no dimension {', '.join(sorted(unknown_dims))}")
    loading.create_fact_rewrite(warehouse).finish()
    requested_rules = [
        (dim, old, new)
        for dim, dim_rules in rules.items()
        for old, new in dim_rules.items()
        if old != new
    ]
    member_ids = _lookup_member_ids(warehouse, {old for _, old, _ in requested_rules})
    applicable_rules = [
        (dim, old, new) for dim, old, new in requested_rules if (dim, old) in member_ids
    ]
    target_rows = [
        [new if name == dim else None for name in dim_names]
        for dim, _, new in applicable_rules
    ]
    loading.extend_dimensions(
        warehouse,
        create_local_dataframe(
            spark, target_rows, struct(**dict.fromkeys(dim_names, STRING))
        ),
    )
    member_ids |= _lookup_member_ids(warehouse, {new for _, _, new in applicable_rules})

    existing_merges = loading.read_merges(warehouse)
    requested_merges = {
        (dim, member_ids[dim, old]): member_ids[dim, new]
        for dim, old, new in applicable_rules
    }
    if any(
        existing_merges.get(member, target) != target
        for member, target in requested_merges.items()
    ):
        raise ValueError("A member that has been merged cannot be merged into another")
    id_mappings = loading.resolve_merge_chains(existing_merges | requested_merges)
    if new_rows := [
        (*member, target)
        for member, target in requested_merges.items()
        if member not in existing_merges
    ]:
        warehouse.star(loading.MERGES_TABLE).append(
            create_local_dataframe(spark, new_rows, loading.MERGES_SCHEMA).coalesce(1)
        )
    if id_mappings:
        _remap_stored_facts(warehouse, id_mappings)


def count_facts_per_member(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Count the stored facts for each ``dim_name`` and ``member_id``."""
    key_columns = {dimension.name: dimension.key for dimension in DIMENSIONS}
    key_counts = (
        warehouse.star(FACT_TABLE)
        .read(SCHEMAS[FACT_TABLE])
        .groupBy(*named_exprs(**key_columns))
        .count()
    )
    by_member = key_counts.unpivot(
        "count", list(key_columns), "dim_name", "member_id"
    ).groupBy("dim_name", "member_id")
    return by_member.agg(F.sum("count").alias(count_column))


def members_with_targets(warehouse: Warehouse) -> DataFrame:
    """Return all dimension members with ``merged_into``, the name of their merge target, if any."""
    members = loading.read_dimensions(warehouse).members()
    targets = members.selectExpr(
        "dim_name", "member_id AS target_id", "member_name AS merged_into"
    )
    merges = (
        warehouse.star(loading.MERGES_TABLE)
        .read(loading.MERGES_SCHEMA)
        .join(targets, ["dim_name", "target_id"])
    )
    return members.join(merges, ["dim_name", "member_id"], "left").drop("target_id")


def _lookup_member_ids(
    warehouse: Warehouse, names: set[str]
) -> dict[tuple[str, str], int]:
    matches = (
        loading.read_dimensions(warehouse)
        .members()
        .filter(F.col("member_name").isin(*names))
    )
    return {
        (dim, name): id_
        for dim, name, id_ in matches.groupBy("dim_name", "member_name")
        .min("member_id")
        .collect()
    }


def _remap_stored_facts(
    warehouse: Warehouse, id_mappings: dict[str, dict[int, int]]
) -> None:
    facts = warehouse.star(FACT_TABLE).read(SCHEMAS[FACT_TABLE])
    has_merged_id = reduce(
        or_, (F.col(key).isin(*old_ids) for key, old_ids in id_mappings.items())
    )
    partition_key = F.concat_ws("/", "LOAD_ID", "EVENT_MONTH")
    if (
        affected_partitions := facts.filter(has_merged_id)
        .agg(F.collect_set(partition_key))
        .first()[0]
    ):
        loading.create_fact_rewrite(warehouse).run(
            loading.remap_member_ids(
                facts.filter(partition_key.isin(affected_partitions)), id_mappings
            )
        )
