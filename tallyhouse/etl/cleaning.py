"""Clean a raw table according to its spec.

Step order affects the result. Deduplication runs first, so a valid later duplicate is dropped even if the first
occurrence is invalid. Null amounts are filled before incomplete rows are dropped, so those rows are kept with an
amount of 0. Columns are renamed before the event name is set, which preserves the login type.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.etl.specs import Spec, validate_specs
from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators.columns import (
    rename_columns,
    with_constant_column,
    uppercase_columns,
)
from tallyhouse.operators.rows import (
    any_missing_predicate,
    drop_negatives,
    fill_nulls_with_zero,
    filter_allowed_values,
    deduplicate,
    deduplicate_and_filter,
)
from tallyhouse.run_log import RunLog
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import Warehouse


class CleaningStep(NamedTuple):
    table_suffix: str
    apply: Callable[[DataFrame, Spec], DataFrame]


LAST_STEP = "uppercase_columns"
# Maps each step name used in specs to its output table suffix and transformation.
STEPS = {
    "dedup": CleaningStep("DEDUP", lambda df, spec: deduplicate(df, [spec.id_column])),
    "fill_na": CleaningStep(
        "FILLNA", lambda df, spec: fill_nulls_with_zero(df, [spec.amount_column])
    ),
    "drop_negatives": CleaningStep(
        "FILTER_AMOUNT",
        lambda df, spec: drop_negatives(df, spec.amount_column, spec.drop_incomplete),
    ),
    "login_filter": CleaningStep(
        "PURGE_LOGIN_TYPES",
        lambda df, spec: filter_allowed_values(df, "event_name", spec.login_types),
    ),
    "column_rename": CleaningStep(
        "COLUMN_RENAME", lambda df, spec: rename_columns(df, spec.renames)
    ),
    "event_name": CleaningStep(
        "EVENT_NAME",
        lambda df, spec: with_constant_column(df, "event_name", spec.event_name),
    ),
    LAST_STEP: CleaningStep("FINAL", lambda df, spec: uppercase_columns(df)),
}
_FILTER_STEPS = {"dedup", "drop_negatives", "login_filter"}


def rejection_reason(raw_df: DataFrame, spec: Spec) -> Column:
    """Return the reason the spec's filters reject a raw row, or null if it passes. Ignores deduplication."""
    steps = spec.enabled_steps
    if "login_filter" in steps:
        return F.when(F.col("event_name").isin(*spec.login_types), None).otherwise(
            "not_login"
        )
    if "drop_negatives" not in steps:
        return F.expr("string(NULL)")
    required_columns = raw_df.columns if spec.drop_incomplete else [spec.amount_column]
    if "fill_na" in steps:
        required_columns = [
            name
            for name in required_columns
            if name.lower() != spec.amount_column.lower()
        ]
    return F.expr(
        f"""CASE WHEN {quoted(spec.amount_column)} < 0 THEN 'negative_amount'
                 WHEN {any_missing_predicate(raw_df, required_columns)} THEN 'missing_value' END"""
    )


def clean(raw_df: DataFrame, spec: Spec, dedup: bool = True) -> DataFrame:
    """Return a lazy DataFrame of the rows that `clean_and_publish` would write.

    With ``dedup=False`` each row is processed independently. Filter predicates are evaluated before the shuffle,
    so columns used only by the filters are not shuffled.
    """
    steps = spec.enabled_steps
    is_valid = F.isnull(rejection_reason(raw_df, spec))
    df = (
        deduplicate_and_filter(raw_df, [spec.id_column], is_valid)
        if dedup and "dedup" in steps
        else raw_df.filter(is_valid)
    )
    for step in steps:
        if step not in _FILTER_STEPS:
            df = STEPS[step].apply(df, spec)
    return df


def step_table_name(table_name: str, step: str = LAST_STEP) -> str:
    """Return a step's output table name, such as ``C_DEPOSIT_FINAL``. Defaults to the final step."""
    return f"C_{table_name}_{STEPS[step].table_suffix}"


def clean_and_publish(
    raw_df: DataFrame,
    spec: Spec,
    warehouse: Warehouse,
    log: RunLog,
    keep_steps: bool = False,
) -> dict[str, DataFrame]:
    """Clean a raw table, overwrite its final table, and return the published tables keyed by name.

    With ``keep_steps``, intermediate results are also written. Otherwise all steps run as a single Spark job that
    observes the row count after each step, and a failure in that job is logged against every step. Empty input
    never overwrites an existing table.
    """
    steps = [*spec.enabled_steps, LAST_STEP]
    row_count = raw_df.count()
    df = raw_df
    is_empty = row_count == 0
    published_dfs = {}
    for step_group in [[step] for step in steps] if keep_steps else [steps]:
        with log.steps(spec.table_name, step_group, rows_in=row_count) as log_records:
            observations = [Observation() for _ in step_group]
            for step, observation in zip(step_group, observations):
                df = (
                    STEPS[step]
                    .apply(df, spec)
                    .observe(observation, *named_exprs(rows="count(*)"))
                )
            name = step_table_name(spec.table_name, step_group[-1])
            table = warehouse.clean(name)
            if is_empty and table.exists():
                published_dfs[name] = table.read()
            else:
                published_dfs[name] = df = table.replace(df)
            for record, observation in zip(log_records, observations):
                record.rows_in = row_count
                record.rows_out = row_count = (
                    observation.get["rows"] if row_count else 0
                )
    return published_dfs


def clean_and_publish_all(
    raw_dfs: Mapping[str, DataFrame],
    specs: Sequence[Spec],
    warehouse: Warehouse,
    log: RunLog,
    keep_steps: bool = False,
) -> dict[str, DataFrame]:
    """Run `clean_and_publish` concurrently on the raw tables, which are keyed by their spec's ``table_name``."""
    validate_specs(specs)
    results = map_concurrently(
        warehouse.spark,
        lambda spec: clean_and_publish(
            raw_dfs[spec.table_name], spec, warehouse, log, keep_steps
        ),
        [spec for spec in specs if spec.table_name in raw_dfs],
    )
    return {name: df for published_dfs in results for name, df in published_dfs.items()}
