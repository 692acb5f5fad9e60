"""Load data into the persisted star schema.

Dimensions are append-only, and each load writes its own fact partition. Loads are therefore idempotent: rerunning a
complete or partial load never changes an id or duplicates a fact. Loads must not run concurrently.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.etl.cleaning import clean
from tallyhouse.etl.specs import STANDARD_SPECS
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sets import find_missing_rows, union_all
from tallyhouse.run_log import RunLog
from tallyhouse.schemas import BIGINT, STRING, struct
from tallyhouse.scratch import materialize, short_lived_scratch
from tallyhouse.session import (
    create_local_dataframe,
    map_concurrently,
    run_concurrently,
)
from tallyhouse.sources.rewrites import PartitionRewrite
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.model import (
    DIMENSIONS,
    FACT_TABLE,
    SCHEMAS,
    USERS,
    Dimension,
    Star,
    union_activities,
    unpivot_category_names,
)

MAX_NAMES_IN_ONE_TASK = 1_000_000
LOAD_REPORT_SCHEMA = struct(
    table_name=STRING, rows_before=BIGINT, rows_added=BIGINT, rows_after=BIGINT
)
MERGES_TABLE = "MEMBER_MERGES"
MERGES_SCHEMA = struct(dim_name=STRING, member_id=BIGINT, target_id=BIGINT)


class IntegrityError(RuntimeError):
    """Raised when a fact's foreign key or an activity's category name is missing from its dimension."""


def read_dimensions(warehouse: Warehouse) -> Star:
    """Read only the category dimensions from the warehouse."""
    return Star.read(warehouse, [dimension.table for dimension in DIMENSIONS])


def seed_star(
    warehouse: Warehouse,
    members: DataFrame | None = None,
    users: DataFrame | None = None,
) -> None:
    """Seed the star schema from external dimensions, preserving their ids. Existing tables are left unchanged."""
    tables = (
        {}
        if members is None
        else {dimension.table: dimension.rows_of(members) for dimension in DIMENSIONS}
    )
    if users is not None:
        tables[USERS] = users.selectExpr("user_id AS USER_ID")
    missing_tables = [
        name
        for name in tables
        if not warehouse.star(name).read(SCHEMAS[name]).inputFiles()
    ]
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.star(name).append(tables[name]),
        missing_tables,
    )


def build_new_members(
    warehouse: Warehouse, activities: DataFrame
) -> dict[str, DataFrame]:
    """Build the new rows for all five category dimensions in a single pass, keyed by table name.

    New members get sequential ids in name order, starting after the dimension's current maximum id.
    """
    members = read_dimensions(warehouse).members()
    observation = Observation()
    names = materialize(
        union_all([unpivot_category_names(activities), members])
        .groupBy("dim_name", "member_name")
        .agg(*named_exprs(stored_id="max(member_id)"))
        .observe(observation, *map(_new_name_count_and_max_id, DIMENSIONS)),
        "names",
    )
    new_members = {}
    for dimension in DIMENSIONS:
        new_count, max_id = observation.get[dimension.name]
        if not new_count:
            continue
        new_names = _add_row_numbers(
            names.filter(f"dim_name = '{dimension.name}' AND stored_id IS NULL"),
            new_count,
        )
        new_members[dimension.table] = dimension.rows_of(
            new_names.selectExpr("*", f"{max_id}L + place AS member_id")
        )
    return new_members


def extend_dimensions(warehouse: Warehouse, activities: DataFrame) -> int:
    """Append the activities' new category names to their dimensions and return the number of rows added."""

    def append_members(table_name: str) -> int:
        return warehouse.star(table_name).append(new_members[table_name])

    with short_lived_scratch(warehouse.spark):
        new_members = build_new_members(warehouse, activities)
        return sum(map_concurrently(warehouse.spark, append_members, new_members))


def validate_member_names(warehouse: Warehouse, activities: DataFrame) -> None:
    """Raise `IntegrityError` if any non-null category name in the activities is missing from its dimension."""
    with short_lived_scratch(warehouse.spark):
        if missing_members := build_new_members(warehouse, activities):
            examples = (
                f"{name} has no id for {df.first()[1]}"
                for name, df in sorted(missing_members.items())
            )
            raise IntegrityError("; ".join(examples))


def insert_new_users(warehouse: Warehouse, users: DataFrame) -> int:
    """Append distinct non-null user ids missing from the users dimension and return the number of rows added."""
    table = warehouse.star(USERS)
    incoming_users = users.filter("user_id IS NOT NULL").selectExpr(
        "string(user_id) AS USER_ID"
    )
    return table.append(find_missing_rows(incoming_users, table.read(SCHEMAS[USERS])))


def load_facts(warehouse: Warehouse, activities: DataFrame, load_id: str) -> DataFrame:
    """Convert the activities to facts, overwrite the ``load_id`` partition and return the written facts.

    All category names must already exist in the dimensions. Each load is partitioned by month because late-arriving
    rows span many days. Files are sorted by timestamp so that single-day queries can skip the rest of the month.
    """
    validate_load_id(load_id)
    create_fact_rewrite(warehouse).finish()
    facts = remap_member_ids(
        read_dimensions(warehouse).to_facts(activities),
        resolve_merge_chains(read_merges(warehouse)),
    )
    return (
        warehouse.star(FACT_TABLE)
        .partition("LOAD_ID", load_id)
        .replace(_rebalance_and_sort(facts, "EVENT_MONTH"), ["EVENT_MONTH"])
    )


def create_fact_rewrite(warehouse: Warehouse) -> PartitionRewrite:
    """Create a `PartitionRewrite` that updates the fact table by overwriting whole partitions."""
    partition_columns = ("LOAD_ID", "EVENT_MONTH")

    def overwrite_partitions(facts: DataFrame) -> None:
        warehouse.star(FACT_TABLE).replace_partitions(
            _rebalance_and_sort(facts, *partition_columns), *partition_columns
        )

    return PartitionRewrite(
        warehouse.spark, warehouse.star("_rewrite").path, overwrite_partitions
    )


def read_merges(warehouse: Warehouse) -> dict[tuple[str, int], int]:
    """Return ``{(dimension name, merged id): target id}``. Merges are manual, so there are few enough to collect."""
    table = warehouse.star(MERGES_TABLE)
    return (
        {
            (dim, old_id): new_id
            for dim, old_id, new_id in table.read(MERGES_SCHEMA).collect()
        }
        if table.exists()
        else {}
    )


def resolve_merge_chains(
    merges: Mapping[tuple[str, int], int],
) -> dict[str, dict[int, int]]:
    """Resolve merges transitively and return ``{key column: {merged id: final id}}``."""
    key_columns = {dimension.name: dimension.key.upper() for dimension in DIMENSIONS}
    id_mappings = {}
    for (dim, old_id), new_id in merges.items():
        visited = {old_id}
        while (dim, new_id) in merges:
            if new_id in visited:
                raise ValueError(f"The merges of {dim} go in a circle")
            visited.add(new_id)
            new_id = merges[dim, new_id]
        id_mappings.setdefault(key_columns[dim], {})[old_id] = new_id
    return id_mappings


def remap_member_ids(
    facts: DataFrame, id_mappings: Mapping[str, Mapping[int, int]]
) -> DataFrame:
    for key, id_mapping in id_mappings.items():
        when_clauses = " ".join(
            f"WHEN {old_id:d} THEN {new_id:d}" for old_id, new_id in id_mapping.items()
        )
        facts = facts.withColumn(
            key, F.expr(f"CASE {key} {when_clauses} ELSE {key} END")
        )
    return facts


def load_activities(warehouse: Warehouse, activities: DataFrame, load_id: str) -> None:
    """Extend the category dimensions, then load the facts. ``activities`` is read twice, so materialize it first."""
    extend_dimensions(warehouse, activities)
    load_facts(warehouse, activities, load_id)


def validate_foreign_keys(facts: DataFrame, star: Star) -> int:
    """Return the fact count, raising `IntegrityError` if any non-null foreign key is missing from its dimension."""
    key_counts = facts.groupBy(
        *named_exprs(**{dimension.name: dimension.key for dimension in DIMENSIONS})
    ).count()
    dim_keys = (
        star.members().selectExpr("dim_name", "member_id", "true AS known").distinct()
    )
    fact_keys = key_counts.unpivot("count", None, "dim_name", "member_id").join(
        dim_keys, ["dim_name", "member_id"], "left"
    )
    orphan_key_expr = "min(struct(dim_name, member_id)) FILTER (WHERE member_id IS NOT NULL AND known IS NULL)"
    fact_count, orphan_key = fact_keys.selectExpr(
        f"nvl(sum(count), 0) div {len(DIMENSIONS)}", orphan_key_expr
    ).first()
    if orphan_key:
        raise IntegrityError(
            f"The {orphan_key.dim_name} dimension has no id {orphan_key.member_id}"
        )
    return fact_count


def load_star(
    warehouse: Warehouse,
    activities: DataFrame,
    users: DataFrame | None,
    load_id: str,
    log: RunLog,
) -> DataFrame:
    """Run a complete audited load: load the six dimensions, then the fact table, then validate its foreign keys.

    Returns each table's row count before and after the load. Initial counts come from one pass over the file footers;
    after that, only rows written by this load are counted. ``activities`` is read twice, so materialize it first.
    """
    validate_load_id(load_id)
    spark = warehouse.spark
    fact_partition = warehouse.star(FACT_TABLE).partition("LOAD_ID", load_id)
    create_fact_rewrite(warehouse).finish()

    def find_new_names() -> dict[str, DataFrame]:
        with log.step("DIMENSIONS", "find_new_names"):
            return build_new_members(warehouse, activities)

    def load_table(name: str) -> tuple:
        with log.step(name, "load", rows_in=rows_before[name]) as record:
            if name == FACT_TABLE:
                rows_replaced = (
                    fact_partition.read(SCHEMAS[FACT_TABLE]).count()
                    if fact_partition.exists()
                    else 0
                )
                rows_added = (
                    validate_foreign_keys(
                        load_facts(warehouse, activities, load_id),
                        read_dimensions(warehouse),
                    )
                    - rows_replaced
                )
            elif name == USERS:
                rows_added = 0 if users is None else insert_new_users(warehouse, users)
            else:
                rows_added = (
                    warehouse.star(name).append(new_members[name])
                    if name in new_members
                    else 0
                )
            record.rows_out = rows_before[name] + rows_added
        return name, rows_before[name], rows_added, record.rows_out

    with short_lived_scratch(spark):
        rows_before, new_members = run_concurrently(
            spark, Star.read(warehouse).row_counts, find_new_names
        )
        dimension_counts = map_concurrently(
            spark, load_table, [name for name in SCHEMAS if name != FACT_TABLE]
        )
    return create_local_dataframe(
        spark, [*dimension_counts, load_table(FACT_TABLE)], LOAD_REPORT_SCHEMA
    )


def load_raw_activity(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    load_id: str,
    log: RunLog,
    admit_new_names: bool = True,
) -> None:
    """Clean the raw activity tables and load them as facts, logging each step's output row count.

    If ``admit_new_names`` is false, an unknown category name fails the load before any fact is written or replaced.
    """
    with short_lived_scratch(warehouse.spark):
        with log.step(FACT_TABLE, "clean") as record:
            activities = materialize(
                union_activities(
                    clean(df, STANDARD_SPECS[name]) for name, df in raw.items()
                ),
                "clean",
            )
            record.rows_out = activities.count()
        if admit_new_names:
            with log.step(FACT_TABLE, "extend_dimensions") as record:
                record.rows_out = extend_dimensions(warehouse, activities)
        with log.step(FACT_TABLE, "load_fact") as record:
            if not admit_new_names:
                validate_member_names(warehouse, activities)
            load_facts(warehouse, activities, load_id)
            record.rows_out = (
                warehouse.star(FACT_TABLE).read(SCHEMAS[FACT_TABLE]).count()
            )


def validate_load_id(load_id: str) -> None:
    """Check that the load id is safe to use as a directory name, to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
        raise ValueError(f"{load_id!r} is no plain load id")


def _rebalance_and_sort(facts: DataFrame, *partition_columns: str) -> DataFrame:
    return facts.hint("rebalance", *map(F.col, partition_columns)).sortWithinPartitions(
        *partition_columns, "EVENT_TIMESTAMP"
    )


def _new_name_count_and_max_id(dimension: Dimension) -> Column:
    """Build an aggregate expression for the dimension's number of new names and its maximum existing id."""
    dim_filter = f"dim_name = '{dimension.name}'"
    metrics = named_exprs(
        n_new=f"count_if({dim_filter} AND stored_id IS NULL)",
        last_id=f"greatest(max(if({dim_filter}, stored_id, 0)), 0)",
    )
    return F.struct(*metrics).alias(dimension.name)


def _add_row_numbers(names: DataFrame, count: int) -> DataFrame:
    """Add a ``place`` row number ordered by name, using a single task only when ``count`` is small enough."""
    if count > MAX_NAMES_IN_ONE_TASK:
        return add_running_columns(
            names, [], ["member_name"], totals={"place": F.lit(1)}
        )
    return names.coalesce(1).selectExpr(
        "*", "row_number() OVER (PARTITION BY dim_name ORDER BY member_name) AS place"
    )
