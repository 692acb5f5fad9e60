"""Staging and cleaning jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.batch import load_final_tables
from tallyhouse.etl import specs
from tallyhouse.etl.cleaning import clean, clean_and_publish_all
from tallyhouse.etl.inference import infer_column_types
from tallyhouse.etl.staging import QUARANTINE, route_files, schema_drift, stage
from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators import rows as row_operators
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.sets import union_all, union_with_label
from tallyhouse.plans.dataset import Dataset
from tallyhouse.reports.quality import clean_table_sizes
from tallyhouse.run_log import RunLog
from tallyhouse.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, INT, STRING, struct
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.model import zero_as_missing

# Maps alternate spellings in the source data to canonical category names.
NAME_VARIANTS = {
    "currency": {"MXN": "mxn", "BTC": "btc", "xbt": "btc"},
    "tx_status": {"COMPLETE": "complete", "completed": "complete"},
    "interface": {"APP": "app"},
}
_CELL_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (TIMESTAMP, BIGINT, DOUBLE, BOOLEAN, STRING)
}
_TEXT_CELLS_SCHEMA = struct(
    seq=BIGINT,
    column_no=INT,
    staging_table_name=STRING,
    column_name=STRING,
    value=STRING,
)
_TYPED_CELLS_SCHEMA = struct(
    seq=BIGINT,
    column_name=STRING,
    table_name=STRING,
    inferred_type=STRING,
    **{f"{type_name}_value": data_type for type_name, data_type in _CELL_TYPES.items()},
)


def route_files_to_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: list each source file, its spec, and whether it would be loaded, skipped or rejected."""
    dataset = Dataset(spark, data_dir)
    routes_df = dataset.table("cleaning_specs").selectExpr(
        "file_name AS spec_file_name", "table_name", "staging_table_name"
    )
    files_df = route_files(dataset.table("source_lines"), routes_df)
    return files_df.select(
        "folder", "file_name", "table_name", "staging_table_name", "n_lines", "action"
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type that fits all values of each source column, to propose schemas and detect drift."""
    return infer_column_types(Dataset(spark, data_dir).table("source_lines"))


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate columns in each source file, compared with its table's schema."""
    dataset = Dataset(spark, data_dir)
    return schema_drift(
        dataset.table("source_lines"), specs.read_specs(dataset.table("cleaning_specs"))
    )


def ingest_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source files into typed raw tables, and return all their rows."""
    dataset = Dataset(spark, data_dir)
    return _union_to_schema(
        spark,
        _stage_source_files(dataset, dataset.warehouse(output_dir)),
        "staging_table_name",
    ).drop("login_type")


def quarantined_source_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source files, and return the malformed lines so they can be reported to the data provider."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    _stage_source_files(dataset, warehouse)
    return warehouse.quarantine(QUARANTINE).read()


def clean_by_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and clean the source files according to the spec table, and return the rows of all final tables."""
    dataset = Dataset(spark, data_dir)
    final_tables = load_final_tables(
        dataset.source_directory(),
        dataset.table("cleaning_specs"),
        dataset.warehouse(output_dir),
    )
    return _union_to_schema(spark, final_tables, "table_name")


def stage_multiline_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage partner files with arbitrary columns as text, and return one row per field of each valid record."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    partner_specs = specs.read_specs(dataset.table("partner_specs"), dialect="office")
    with RunLog(warehouse) as log:
        raw_tables = stage(
            dataset.source_directory("partner_lines").read(spark),
            partner_specs,
            warehouse,
            log,
            as_text=True,
        )
    cell_dfs = [
        raw_tables[spec.table_name]
        .selectExpr(
            "seq", "values", "posexplode(column_names) AS (position, column_name)"
        )
        .select("*", *named_exprs(column_no="position + 1", value="values[position]"))
        .withColumn("staging_table_name", F.lit(spec.staging_table_name))
        for spec in partner_specs
        if spec.table_name in raw_tables
    ]
    return conform_to_schema(
        union_all([create_local_dataframe(spark, [], _TEXT_CELLS_SCHEMA), *cell_dfs]),
        _TEXT_CELLS_SCHEMA,
    )


def clean_inferred_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and clean partner files with inferred schemas, and unpivot the final tables into typed values."""
    dataset = Dataset(spark, data_dir)
    partner_specs = [
        replace(spec, schema=None)
        for spec in specs.read_specs(dataset.table("partner_specs"), dialect="office")
    ]
    final_tables = load_final_tables(
        dataset.source_directory("partner_lines"),
        partner_specs,
        dataset.warehouse(output_dir),
    )
    cell_dfs = [
        _unpivot_typed_cells(df).withColumn("table_name", F.lit(name))
        for name, df in final_tables.items()
    ]
    return union_all(
        [create_local_dataframe(spark, [], _TYPED_CELLS_SCHEMA), *cell_dfs]
    )


def clean_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the final users table, keeping the first record received for each user id."""
    [users_df] = _publish_clean_tables(
        Dataset(spark, data_dir), [specs.USERS], output_dir
    )[0].values()
    return users_df.select("seq", "load_date", "user_id")


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the final deposit and withdrawal tables, and return their union."""
    final_tables, _ = _publish_clean_tables(
        Dataset(spark, data_dir), [specs.DEPOSIT, specs.WITHDRAWAL], output_dir
    )
    return conform_to_schema(
        union_all(final_tables.values()),
        schemas.standard_schema("event_name", *schemas.WITHDRAWAL.names),
    )


def clean_logins(
    spark: SparkSession,
    data_dir: str,
    login_types: Sequence[str] = specs.LOGIN_TYPES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the final logins table, including each login's type."""
    spec = replace(specs.EVENT, login_types=tuple(login_types))
    [logins_df] = _publish_clean_tables(Dataset(spark, data_dir), [spec], output_dir)[
        0
    ].values()
    return logins_df.select(
        "id", "event_timestamp", "user_id", "login_type", "event_name"
    )


def cleaning_step_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the output of every cleaning step, and return row and null counts for each table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    tables, _ = _publish_clean_tables(
        dataset, list(specs.STANDARD_SPECS.values()), warehouse.root, keep_steps=True
    )
    return clean_table_sizes(warehouse, tables)


def run_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the four raw tables, and return the run log entries for this run's steps."""
    _, log = _publish_clean_tables(
        Dataset(spark, data_dir), list(specs.STANDARD_SPECS.values()), output_dir
    )
    steps_df = log.read().filter("table_name IS NOT NULL")
    return steps_df.select(
        "table_name", "step", "status", "step_no", "row_count", "message", "run_id"
    )


def drop_negatives_keep_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean withdrawals, flagging rows with missing values as ``incomplete`` instead of dropping them."""
    cleaned_df = clean(
        Dataset(spark, data_dir).table("raw_withdrawals"),
        replace(specs.WITHDRAWAL, drop_incomplete=False),
    )
    is_incomplete = row_operators.any_missing_predicate(cleaned_df, cleaned_df.columns)
    return cleaned_df.select(
        "seq", *schemas.WITHDRAWAL.names, *named_exprs(incomplete=is_incomplete)
    )


def replace_values(
    spark: SparkSession,
    data_dir: str,
    replacements: Mapping[str, Mapping] = NAME_VARIANTS,
) -> DataFrame:
    """Standardise category names in raw withdrawals using a ``{column: {old: new}}`` mapping."""
    withdrawals_df = (
        Dataset(spark, data_dir)
        .table("raw_withdrawals")
        .select("seq", *schemas.WITHDRAWAL.names)
    )
    return row_operators.replace_values(withdrawals_df, replacements)


def activity_zero_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean activities for consumers that treat zero as missing: zero amounts become null, missing users ``0``."""
    activities_df = zero_as_missing(Dataset(spark, data_dir).activities())
    return activities_df.select(
        "event_name", "seq", "event_timestamp", "user_id", "amount"
    )


def union_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three raw activity tables and fill nulls with zero, for consumers that do not accept nulls."""
    combined_df = union_with_label(
        Dataset(spark, data_dir).raw_activity(), "table_name"
    )
    return row_operators.fill_nulls_with_zero(
        combined_df.select("table_name", "seq", *schemas.WITHDRAWAL.names, "event_name")
    )


def _stage_source_files(dataset: Dataset, warehouse: Warehouse) -> dict[str, DataFrame]:
    all_specs = specs.read_specs(dataset.table("cleaning_specs"))
    with RunLog(warehouse) as log:
        raw_tables = stage(
            dataset.source_directory().read(dataset.spark), all_specs, warehouse, log
        )
    return {
        spec.staging_table_name: raw_tables[spec.table_name]
        for spec in all_specs
        if spec.table_name in raw_tables
    }


def _publish_clean_tables(
    dataset: Dataset,
    table_specs: Sequence[specs.Spec],
    output_dir: str | None,
    keep_steps: bool = False,
) -> tuple[dict[str, DataFrame], RunLog]:
    warehouse = dataset.warehouse(output_dir)
    with RunLog(warehouse) as log:
        return (
            clean_and_publish_all(
                dataset.raw(*(spec.table_name for spec in table_specs)),
                table_specs,
                warehouse,
                log,
                keep_steps,
            ),
            log,
        )


def _unpivot_typed_cells(df: DataFrame) -> DataFrame:
    def build_cell_struct(column_name: str, column_type: str) -> Column:
        value_cols = [
            (
                F.col(quoted(column_name))
                if type_name == column_type
                else F.lit(None).cast(type_name)
            ).alias(f"{type_name}_value")
            for type_name in _CELL_TYPES
        ]
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.lit(column_type).alias("inferred_type"),
            *value_cols,
        )

    return df.select(
        "seq",
        F.inline(
            F.array(*(build_cell_struct(*column) for column in df.drop("seq").dtypes))
        ),
    )


def _union_to_schema(
    spark: SparkSession, tables: Mapping[str, DataFrame], label: str
) -> DataFrame:
    schema = schemas.struct(
        seq=schemas.BIGINT, **{label: schemas.STRING}, **schemas.COLUMN_TYPES
    )
    return (
        conform_to_schema(union_with_label(tables, label), schema)
        if tables
        else create_local_dataframe(spark, [], schema)
    )
