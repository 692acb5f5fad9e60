"""Cleaning specs that map each source file to its target table and cleaning steps."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from tallyhouse import schemas

# The event names that count as a login.
LOGIN_TYPES = ("login", "2falogin", "login_api")

# Supported steps per table, in execution order. Other tables support only deduplication.
STEPS_BY_TABLE = {
    "EVENT": ("dedup", "login_filter", "column_rename", "event_name"),
    "DEPOSIT": ("dedup", "fill_na", "drop_negatives", "event_name"),
    "WITHDRAWAL": ("dedup", "fill_na", "drop_negatives", "event_name"),
}
KNOWN_STEPS = frozenset(step for steps in STEPS_BY_TABLE.values() for step in steps)
DIALECTS = ("strict", "office")
MAX_SPECS = 1_000


class SpecError(ValueError):
    """Raised for invalid specs, before any table is written."""


@dataclass(frozen=True)
class Spec:
    """Staging and cleaning configuration for source files with a given name.

    If ``schema`` is omitted, it is inferred from the files, and ``time_column`` names the candidate timestamp column.
    The ``strict`` dialect expects one record per line. The ``office`` dialect handles spreadsheet and help desk
    exports: multiline quoted fields, unescaped quotes, blank lines before the header, scientific notation and
    abbreviated timestamps. ``time_format`` is a Spark datetime pattern for non-ISO timestamps.
    """

    file_name: str
    table_name: str
    staging_table_name: str
    id_column: str
    steps: tuple[str, ...]
    schema: StructType | None = None
    amount_column: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    event_name: str | None = None
    login_types: tuple[str, ...] = LOGIN_TYPES
    drop_incomplete: bool = True
    dialect: str = "strict"
    time_column: str | None = None
    time_format: str | None = None

    @property
    def is_office(self) -> bool:
        return self.dialect == "office"

    @property
    def enabled_steps(self) -> list[str]:
        """The configured steps that this table supports, in execution order."""
        return [
            step
            for step in STEPS_BY_TABLE.get(self.table_name, ("dedup",))
            if step in self.steps
        ]


def _build_standard_spec(table: str, id_column: str = "id", **kwargs) -> Spec:
    steps = STEPS_BY_TABLE.get(table, ("dedup",))
    return Spec(
        f"{table.lower()}.csv",
        table,
        f"RAW_{table}",
        id_column,
        steps,
        schemas.BY_TABLE[table],
        **kwargs,
    )


USERS = _build_standard_spec("USERS", id_column="user_id")
EVENT = _build_standard_spec(
    "EVENT", renames={"event_name": "login_type"}, event_name="login"
)
DEPOSIT = _build_standard_spec("DEPOSIT", amount_column="amount", event_name="deposit")
WITHDRAWAL = _build_standard_spec(
    "WITHDRAWAL", amount_column="amount", event_name="withdrawal"
)
STANDARD_SPECS = {spec.table_name: spec for spec in (USERS, EVENT, DEPOSIT, WITHDRAWAL)}
ACTIVITY_TABLES = ("DEPOSIT", "WITHDRAWAL", "EVENT")


def read_specs(
    specs_df: DataFrame,
    login_types: Sequence[str] = LOGIN_TYPES,
    dialect: str = "strict",
) -> list[Spec]:
    """Parse and validate a spec table (see the README for its columns). Rows without a dialect use ``dialect``."""
    parsed_df = specs_df.selectExpr(
        "*", "from_json(nvl(rename_columns, '{}'), 'map<string, string>') AS renames"
    )
    rows = parsed_df.toDF(*[name.lower() for name in parsed_df.columns]).take(
        MAX_SPECS + 1
    )
    if len(rows) > MAX_SPECS:
        raise SpecError(f"A spec table has at most {MAX_SPECS} rows")
    specs = []
    for row in sorted(rows, key=lambda row: row.file_name):
        if row.renames is None:
            raise SpecError(
                f"{row.file_name}: unreadable rename_columns {row.rename_columns!r}"
            )
        specs.append(
            Spec(
                file_name=row.file_name,
                table_name=row.table_name,
                staging_table_name=row.staging_table_name,
                id_column=row.id_column_name,
                steps=tuple(
                    step.strip()
                    for step in (row.conditions or "").split(",")
                    if step.strip()
                ),
                schema=schemas.BY_TABLE.get(row.table_name),
                amount_column=row.filter_columns,
                renames=row.renames,
                event_name=row.event_name,
                login_types=tuple(login_types),
                dialect=row.asDict().get("dialect") or dialect,
                time_column=row.asDict().get("time_column"),
                time_format=row.asDict().get("time_format"),
            )
        )
    validate_specs(specs)
    return specs


def validate_specs(specs: Sequence[Spec]) -> None:
    """Validate the specs, raising a `SpecError` that lists all errors found."""
    errors = [
        f"{spec.file_name}: {error}"
        for spec in specs
        for error in _find_spec_errors(spec)
    ]
    for attribute in ("file_name", "table_name", "staging_table_name"):
        duplicates = _find_duplicates(getattr(spec, attribute) for spec in specs)
        errors += [
            f"more than one spec has the {attribute} {value}" for value in duplicates
        ]
    if errors:
        raise SpecError("; ".join(errors))


def _find_spec_errors(spec: Spec) -> Iterable[str]:
    # Table names are used as directory names, so restrict them to prevent path traversal.
    for name in (spec.table_name, spec.staging_table_name):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name or ""):
            yield f"{name!r} is no plain table name"
    if spec.dialect not in DIALECTS:
        yield f"unknown dialect {spec.dialect}"
    for step in sorted(set(spec.steps) - KNOWN_STEPS):
        yield f"unknown step {step}"
    if spec.amount_column is None and {"fill_na", "drop_negatives"} & set(
        spec.enabled_steps
    ):
        yield "its steps need an amount column"
    if "login_filter" in spec.enabled_steps and not spec.login_types:
        yield "its steps need at least one login type"
    if spec.schema is None:
        return
    numeric_columns = [
        column.name
        for column in spec.schema
        if isinstance(column.dataType, NumericType)
    ]
    if "dedup" in spec.enabled_steps and spec.id_column not in spec.schema.names:
        yield f"unknown id column {spec.id_column}"
    if spec.amount_column is not None and spec.amount_column not in numeric_columns:
        yield f"unknown amount column {spec.amount_column}"
    renames = spec.renames if "column_rename" in spec.enabled_steps else {}
    for name in _find_duplicates(
        renames.get(name, name).lower() for name in ["seq", *spec.schema.names]
    ):
        yield f"two columns would be named {name}"


def _find_duplicates(values: Iterable[str]) -> list[str]:
    return [value for value, count in Counter(values).items() if count > 1]
