"""End-to-end batch jobs: cleaning, star schema loading, or both in one run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.etl.cleaning import clean_and_publish_all, step_table_name
from tallyhouse.etl.specs import (
    ACTIVITY_TABLES,
    STANDARD_SPECS,
    Spec,
    validate_specs,
    read_specs,
)
from tallyhouse.etl.staging import stage
from tallyhouse.run_log import RunLog
from tallyhouse.scratch import short_lived_scratch
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.csv_files import CsvDirectory
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.export import export_star
from tallyhouse.star.loading import validate_load_id, load_star
from tallyhouse.star.model import Star, union_activities, zero_as_missing


def load_final_tables(
    source: CsvDirectory,
    specs: DataFrame | Sequence[Spec],
    warehouse: Warehouse,
    keep_steps: bool = False,
) -> dict[str, DataFrame]:
    """Stage and clean a directory of CSV files using a spec table or a sequence of `Spec` objects.

    Returns the final tables that received rows, keyed by ``table_name``.
    """
    specs = _validated_specs(specs)
    with RunLog(warehouse) as log:
        return _stage_and_clean(source, specs, warehouse, log, keep_steps)


def model_final_tables(
    warehouse: Warehouse,
    load_id: str,
    export_dir: str | None = None,
    zero_is_missing: bool = False,
) -> Star:
    """Load the warehouse's current final tables into the star schema, and optionally export it.

    Use a unique ``load_id`` per input batch. Rerunning a load is idempotent, whether or not it completed.
    ``zero_is_missing`` applies `zero_as_missing` to the facts before loading.
    """
    tables = {
        table_name: warehouse.clean(step_table_name(table_name))
        for table_name in STANDARD_SPECS
    }
    final_dfs = {
        table_name: table.read()
        for table_name, table in tables.items()
        if table.exists()
    }
    if not final_dfs:
        raise FileNotFoundError(f"There are no final tables in {warehouse.root}")
    with RunLog(warehouse) as log:
        return _load_star_schema(
            final_dfs, warehouse, log, load_id, export_dir, zero_is_missing
        )


def load_directory(
    source: CsvDirectory,
    specs: DataFrame | Sequence[Spec],
    warehouse: Warehouse,
    load_id: str,
    export_dir: str | None = None,
    keep_steps: bool = False,
    zero_is_missing: bool = False,
) -> Star:
    """Combine `load_final_tables` and `model_final_tables` in a single run.

    Only data from this directory is loaded; final tables left by earlier batches are ignored.
    """
    validate_load_id(load_id)
    specs = _validated_specs(specs)
    with RunLog(warehouse) as log:
        final_dfs = _stage_and_clean(source, specs, warehouse, log, keep_steps)
        return _load_star_schema(
            final_dfs, warehouse, log, load_id, export_dir, zero_is_missing
        )


def _validated_specs(specs: DataFrame | Sequence[Spec]) -> Sequence[Spec]:
    if isinstance(specs, DataFrame):
        return read_specs(specs)
    validate_specs(specs)
    return specs


def _stage_and_clean(
    source: CsvDirectory,
    specs: Sequence[Spec],
    warehouse: Warehouse,
    log: RunLog,
    keep_steps: bool,
) -> dict[str, DataFrame]:
    with short_lived_scratch(warehouse.spark):
        raw_dfs = stage(
            source.read(warehouse.spark),
            specs,
            warehouse,
            log,
            source.unread_files(warehouse.spark),
        )
    published_dfs = clean_and_publish_all(raw_dfs, specs, warehouse, log, keep_steps)
    return {
        table_name: published_dfs[step_table_name(table_name)] for table_name in raw_dfs
    }


def _load_star_schema(
    final_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    log: RunLog,
    load_id: str,
    export_dir: str | None,
    zero_is_missing: bool,
) -> Star:
    input_dfs = [final_dfs[name] for name in ACTIVITY_TABLES if name in final_dfs]
    activities_df = union_activities(
        input_dfs or [create_local_dataframe(warehouse.spark, [], schemas.ACTIVITY)]
    )
    if zero_is_missing:
        activities_df = zero_as_missing(activities_df)
    load_star(warehouse, activities_df, final_dfs.get("USERS"), load_id, log)
    star = Star.read(warehouse)
    if export_dir:
        export_star(star, export_dir, log)
    return star
