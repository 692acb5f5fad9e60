"""Star schema table definitions and lookups between category names and surrogate keys.

Names come from source data, so dimensions are unbounded in size. Each is broadcast only after a size check.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_month
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import fill_nulls_with_zero, zero_to_null
from tallyhouse.operators.sets import union_all, union_with_label
from tallyhouse.schemas import ACTIVITY, AMOUNT, BIGINT, DATE, TIMESTAMP, STRING, struct
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A category dimension: an insert-only table of ``ID`` and a name. ``name`` is its column in activity rows."""

    name: str
    name_column: str

    @property
    def table(self) -> str:
        return f"{self.name.upper()}_DIM"

    @property
    def key(self) -> str:
        """Name of the foreign key column in the fact table."""
        return f"{self.name}_id"

    @property
    def schema(self) -> StructType:
        return struct(ID=BIGINT, **{self.name_column.upper(): STRING})

    def rows_of(self, members: DataFrame) -> DataFrame:
        """Select this dimension's rows from a DataFrame of ``dim_name``, ``member_name`` and ``member_id``."""
        dim_members = members.filter(f"dim_name = '{self.name}'")
        return dim_members.selectExpr(
            "member_id AS ID", f"member_name AS {self.name_column.upper()}"
        )


EVENT_NAME = Dimension("event_name", "event_name")
CURRENCY = Dimension("currency", "currency_name")
INTERFACE = Dimension("interface", "interface_name")
TX_STATUS = Dimension("tx_status", "tx_status_name")
LOGIN_TYPE = Dimension("login_type", "login_type_name")
DIMENSIONS = (EVENT_NAME, CURRENCY, INTERFACE, TX_STATUS, LOGIN_TYPE)

USERS = "USERS_DIM"
FACT_TABLE = "USER_ACTIVITIES_FACT"
FACT_VALUE_COLUMNS = ("event_timestamp", "user_id", "amount")
_FACT_SALT_COLUMNS = ", ".join(FACT_VALUE_COLUMNS)
SCHEMAS = {
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    USERS: struct(USER_ID=STRING),
    FACT_TABLE: struct(
        EVENT_TIMESTAMP=TIMESTAMP,
        USER_ID=STRING,
        AMOUNT=AMOUNT,
        **{dimension.key.upper(): BIGINT for dimension in DIMENSIONS},
        LOAD_ID=STRING,
        EVENT_MONTH=DATE,
    ),
}


@dataclass(frozen=True)
class Star:
    """A snapshot of a star schema's tables at the time they were read, keyed by table name."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def read(
        cls, warehouse: Warehouse, table_names: Iterable[str] = tuple(SCHEMAS)
    ) -> "Star":
        """Read all or some of the star schema's tables. Tables not yet written are returned empty."""
        return cls(
            {name: warehouse.star(name).read(SCHEMAS[name]) for name in table_names}
        )

    @classmethod
    def derive(
        cls,
        activities: DataFrame,
        dimensions: Sequence[Dimension] = DIMENSIONS,
        users: DataFrame | None = None,
        names_from: DataFrame | None = None,
    ) -> "Star":
        """Build an ad hoc star schema for querying activities without loading them into a warehouse.

        Only the dimensions are materialized. The fact table stays lazy, and its keys are valid only in this instance.
        ``names_from`` is an optional superset of the activities that is cheaper to scan for category names.
        """
        names = unpivot_category_names(
            activities if names_from is None else names_from, dimensions
        ).distinct()
        members = materialize(
            names.selectExpr("*", "monotonically_increasing_id() + 1 AS member_id"),
            "members",
        )
        tables = {
            dimension.table: dimension.rows_of(members) for dimension in dimensions
        }
        if users is not None:
            tables[USERS] = users
        return cls(tables | {FACT_TABLE: cls(tables).to_facts(activities)})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    @property
    def dimensions(self) -> list[Dimension]:
        return [dimension for dimension in DIMENSIONS if dimension.table in self.tables]

    def members(self) -> DataFrame:
        """Union all category dimensions into one DataFrame of ``dim_name``, ``member_name`` and ``member_id``."""
        dim_dfs = {
            dim.name: self.tables[dim.table].toDF("member_id", "member_name")
            for dim in self.dimensions
        }
        return union_with_label(dim_dfs, "dim_name").select(
            "dim_name", "member_name", "member_id"
        )

    def to_facts(self, activities: DataFrame) -> DataFrame:
        """Replace category names with surrogate keys. Null names get null keys; unknown names fail the job."""
        # event_name is a literal for a single source table, so constant folding would cause a nested-loop join.
        activities = activities.withColumn(
            "event_name", F.expr("explode(array(event_name))")
        )
        key_exprs = []
        for dim in self.dimensions:
            # Deduplicate names, keeping the lowest id, so that the join cannot duplicate facts.
            id_lookup = (
                self.tables[dim.table]
                .groupBy(dim.name_column)
                .min("ID")
                .toDF(dim.name, dim.key)
            )
            activities = lookup_join(
                activities,
                id_lookup,
                [dim.name],
                spread_by=_FACT_SALT_COLUMNS,
                how="left",
            )
            key_exprs.append(f"""CASE WHEN {dim.key} IS NULL AND {dim.name} IS NOT NULL
                         THEN raise_error(concat('{dim.table} has no id for ', {dim.name}))
                         ELSE {dim.key} END AS {dim.key.upper()}""")
        facts = activities.selectExpr(
            *(f"{name} AS {name.upper()}" for name in FACT_VALUE_COLUMNS), *key_exprs
        )
        return facts.withColumn("EVENT_MONTH", utc_month("event_timestamp"))

    def named_facts(self, *dimensions: Dimension, how: str = "left") -> DataFrame:
        """Join facts to their names in the given dimensions (default: all). An inner join drops unmatched facts."""
        facts = self.tables[FACT_TABLE]
        for dim in dimensions or self.dimensions:
            name_lookup = self.tables[dim.table].toDF(dim.key, dim.name_column)
            facts = lookup_join(
                facts, name_lookup, [dim.key], spread_by=_FACT_SALT_COLUMNS, how=how
            )
        return facts

    def activities(self) -> DataFrame:
        """Return denormalized facts, with category names in place of surrogate keys."""
        return self.named_facts().select(
            *FACT_VALUE_COLUMNS, *(dim.name_column for dim in self.dimensions)
        )

    def activities_with_user_known(
        self, same_users: DataFrame | None = None
    ) -> DataFrame:
        """Return a persisted star's `activities` with a ``user_known`` flag for users in the users dimension.

        ``same_users`` is an optional copy of the fact table that is cheaper to scan for skewed user ids.
        """
        known_users = self.tables[USERS].selectExpr("user_id", "true AS listed")
        # Facts have no primary key and may contain any number of duplicates, so salt the join by row position.
        facts = self.tables[FACT_TABLE].withColumn(
            "position", F.monotonically_increasing_id()
        )
        facts = lookup_join(
            facts,
            known_users,
            ["user_id"],
            spread_by="position",
            how="left",
            counted_in=same_users,
        )
        name_columns = [dim.name_column for dim in self.dimensions]
        denormalized = Star({**self.tables, FACT_TABLE: facts}).named_facts()
        return denormalized.selectExpr(
            *FACT_VALUE_COLUMNS, *name_columns, "listed IS NOT NULL AS user_known"
        )

    def row_counts(self) -> dict[str, int]:
        """Count the rows of every table in a single Spark job that reads no columns."""
        labels = union_all(
            df.selectExpr(f"'{name}' AS table_name") for name, df in self.tables.items()
        )
        return dict.fromkeys(self.tables, 0) | dict(
            labels.groupBy("table_name").count().collect()
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def union_activities(clean_tables: Iterable[DataFrame]) -> DataFrame:
    """Union cleaned deposits, withdrawals and logins and conform them to `schemas.ACTIVITY`."""
    return conform_to_schema(union_all(clean_tables), ACTIVITY)


def zero_as_missing(activities: DataFrame) -> DataFrame:
    """Convert zero amounts to null and null user ids to ``0``, for consumers that treat zero as missing."""
    return fill_nulls_with_zero(zero_to_null(activities, ["amount"]), ["user_id"])


def unpivot_category_names(
    activities: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot non-null category names into ``dim_name`` and ``member_name`` rows, retaining the ``keep`` columns."""
    names = activities.unpivot(
        list(keep),
        [dimension.name for dimension in dimensions],
        "dim_name",
        "member_name",
    )
    return names.filter("member_name IS NOT NULL")
