"""Jobs that load the star schema. A new warehouse is seeded from ``stored_members`` and ``stored_users``.

A job that loads facts into an ``output_dir`` requires a ``load_id``: loads with different ids are appended, while
rerunning an id overwrites only the rows of that load.
"""

import logging
import threading
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.batch import load_directory
from tallyhouse.etl import specs
from tallyhouse.etl.cleaning import clean
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.sets import union_all
from tallyhouse.plans import questions
from tallyhouse.plans.cleaning import NAME_VARIANTS
from tallyhouse.plans.dataset import Dataset
from tallyhouse.run_log import RunLog
from tallyhouse.scratch import materialize, short_lived_scratch
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star import loading, merging
from tallyhouse.star.export import export_star, read_export
from tallyhouse.star.model import (
    CURRENCY,
    DIMENSIONS,
    EVENT_NAME,
    FACT_TABLE,
    FACT_VALUE_COLUMNS,
    USERS,
    Star,
    union_activities,
)
from tallyhouse.star.publishing import (
    BUSINESS_QUESTIONS,
    StarNames,
    publish_star,
    run_script,
)
from tallyhouse.star.questions import daily_briefing

logger = logging.getLogger(__name__)

# Start dates of the second and third incremental loads.
LOAD_STARTS = (date(2020, 7, 1), date(2021, 7, 1))
# The catalog is shared across threads, and each script must query the star schema published by its own job.
_publish_lock = threading.Lock()


def upsert_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new members into the five category dimensions and return all members with an ``is_new`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(dataset, output_dir)
    before = loading.read_dimensions(warehouse).members()
    loading.extend_dimensions(warehouse, dataset.activities())
    return _flag_new_users(loading.read_dimensions(warehouse).members(), before)


def upsert_users_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new ids into the users dimension, export it, and return all users with an ``is_new`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    loading.seed_star(warehouse, users=dataset.table("stored_users"))
    before = Star.read(warehouse, [USERS]).tables[USERS]
    loading.insert_new_users(warehouse, dataset.table("raw_users"))
    after = Star.read(warehouse, [USERS])
    with RunLog(warehouse) as log:
        export_star(after, _export_dir(warehouse), log)
    return _flag_new_users(after.tables[USERS].toDF("user_id").dropna(), before)


def load_activity_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load all cleaned activities into the fact table and return it with dimension keys and member names."""
    columns = [
        *FACT_VALUE_COLUMNS,
        *(dim.key for dim in DIMENSIONS),
        *(dim.name_column for dim in DIMENSIONS),
    ]
    return (
        Star.read(_load_fact(Dataset(spark, data_dir), output_dir, load_id))
        .named_facts()
        .select(*columns)
    )


def star_daily_briefing(
    spark: SparkSession,
    data_dir: str,
    day: date = questions.CURRENCY_DAY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the briefing for ``day`` from the star schema in ``warehouse_dir`` (default: a scratch warehouse)."""
    return daily_briefing(
        Star.read(_get_or_load_warehouse(Dataset(spark, data_dir), warehouse_dir)), day
    )


def build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the star schema from the raw tables, export it, and return each table's row count before and after."""
    return _build_star(Dataset(spark, data_dir), output_dir, load_id)[1]


def export_star_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load and export the star schema, then return the activities read back from the CSV files."""
    warehouse, _ = _build_star(Dataset(spark, data_dir), output_dir, load_id)
    stored_fact = Star.read(warehouse, [FACT_TABLE]).tables[FACT_TABLE]
    return read_export(spark, _export_dir(warehouse)).activities_with_user_known(
        same_users=stored_fact
    )


def files_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Run the batch pipeline from source files to star schema export, and return the star schema's activities."""
    dataset = Dataset(spark, data_dir)
    load_id = _resolve_load_id(output_dir, load_id)
    source, cleaning_specs, warehouse = run_concurrently(
        spark,
        dataset.source_directory,
        lambda: specs.read_specs(dataset.table("cleaning_specs")),
        lambda: _create_seeded_warehouse(dataset, output_dir, with_users=True),
    )
    return load_directory(
        source, cleaning_specs, warehouse, load_id, _export_dir(warehouse)
    ).activities_with_user_known()


def recover_failed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Attempt a load with existing dimension members only, rerun it allowing new ones, and return both run logs."""
    dataset = Dataset(spark, data_dir)
    load_id = _resolve_load_id(output_dir, load_id)
    warehouse = _create_seeded_warehouse(dataset, output_dir)
    logs = []
    for run_no, allow_new_members in enumerate([False, True], 1):
        try:
            with RunLog(warehouse) as log:
                loading.load_raw_activity(
                    warehouse, dataset.raw_activity(), load_id, log, allow_new_members
                )
        except loading.IntegrityError as error:
            logger.warning("Run %d of the load %s failed: %s", run_no, load_id, error)
        logs.append(log.read().withColumn("run_no", F.lit(run_no)))
    return union_all(logs).select(
        "run_no", "step", "status", "entry_no", "failed", "row_count", "message"
    )


def star_sql_script(
    spark: SparkSession,
    data_dir: str,
    names: StarNames = StarNames.prefixed("mdm_schema", "dev_"),
    script: str = BUSINESS_QUESTIONS,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the star schema, publish it under qualified names, and return the unioned results of a SQL script."""
    warehouse, _ = _build_star(Dataset(spark, data_dir), output_dir, load_id)
    date_parameters = {
        "activity_day": questions.ACTIVITY_DAY,
        "currency_day": questions.CURRENCY_DAY,
        "history_end": questions.HISTORY_END,
        "logins_from": questions.LOGINS_FROM,
        "logins_to": questions.LOGINS_TO,
    }
    parameters = {
        name: datetime.combine(day, time.min, UTC)
        for name, day in date_parameters.items()
    } | {"more_than": 5}
    with _publish_lock:
        publish_star(warehouse, names)
        results = run_script(spark, script, names, parameters)
    combined = union_all(
        df.select(F.lit(number).alias("statement_no"), "*")
        for number, df in enumerate(results, 1)
    )
    return combined.select(
        sorted(
            combined.columns, key=lambda name: name not in ("statement_no", "subject")
        )
    )


def merge_dimension_members(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Mapping[str, str]] = NAME_VARIANTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge misspelled dimension members and return each member's fact count before and after.

    Uses the star schema in ``warehouse_dir``, or a scratch warehouse by default.
    """
    warehouse = _get_or_load_warehouse(Dataset(spark, data_dir), warehouse_dir)
    join_keys = ["dim_name", "member_id"]
    loading.create_fact_rewrite(warehouse).finish()
    counts_before = materialize(
        merging.count_facts_per_member(warehouse, "facts_before"), "before"
    )
    merging.merge_members(warehouse, rules)
    return (
        merging.members_with_targets(warehouse)
        .join(counts_before, join_keys, "left")
        .join(
            merging.count_facts_per_member(warehouse, "facts_after"), join_keys, "left"
        )
        .fillna(0, ["facts_before", "facts_after"])
        .select(
            "dim_name",
            "member_name",
            "member_id",
            "merged_into",
            "facts_before",
            "facts_after",
        )
    )


def incremental_star_load(
    spark: SparkSession,
    data_dir: str,
    load_starts: Sequence[date] = LOAD_STARTS,
    runs: Sequence[int] = (1, 2, 2, 3),
    output_dir: str | None = None,
) -> DataFrame:
    """Split the raw rows into incremental loads by ``load_date``, run them, and aggregate the facts per load and day.

    Loads are numbered from 1 and cleaned independently. ``runs`` sets the load order; a repeated number is a retry.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(dataset, output_dir)
    raw_tables = dataset.raw_activity()
    boundaries = [date.min, *sorted(load_starts), date.max]

    def clean_load(load_no: int) -> DataFrame:
        date_filter = f"load_date >= DATE '{boundaries[load_no - 1]}' AND load_date < DATE '{boundaries[load_no]}'"
        cleaned = [
            clean(df.filter(date_filter), specs.STANDARD_SPECS[name])
            for name, df in raw_tables.items()
        ]
        return materialize(union_activities(cleaned), "activities")

    load_numbers = sorted(set(runs))
    activities_by_load = dict(
        zip(
            load_numbers, map_concurrently(spark, clean_load, load_numbers), strict=True
        )
    )
    for load_no in runs:
        loading.load_activities(warehouse, activities_by_load[load_no], str(load_no))
    return (
        Star.read(warehouse)
        .named_facts(EVENT_NAME, CURRENCY)
        .withColumns(
            {
                "load_id": F.expr("try_cast(load_id AS int)"),
                "event_date": utc_date("event_timestamp"),
            }
        )
        .groupBy("load_id", "event_date", "event_name", "currency_name")
        .agg(*named_exprs(n_rows="count(*)", total_amount="sum(amount)"))
    )


def _create_seeded_warehouse(
    dataset: Dataset, output_dir: str | None, with_users: bool = False
) -> Warehouse:
    warehouse = dataset.warehouse(output_dir)
    loading.seed_star(
        warehouse,
        dataset.table("stored_members"),
        dataset.table("stored_users") if with_users else None,
    )
    return warehouse


def _resolve_load_id(output_dir: str | None, load_id: str | None) -> str:
    if output_dir and not load_id:
        raise ValueError(
            "A load into an output_dir needs a load_id, which tells a new delivery from a retry"
        )
    return load_id or "full"


def _load_fact(
    dataset: Dataset, output_dir: str | None, load_id: str | None
) -> Warehouse:
    load_id = _resolve_load_id(output_dir, load_id)
    warehouse = _create_seeded_warehouse(dataset, output_dir)
    with short_lived_scratch(dataset.spark):
        loading.load_activities(
            warehouse, materialize(dataset.activities(), "activities"), load_id
        )
    return warehouse


def _get_or_load_warehouse(dataset: Dataset, warehouse_dir: str | None) -> Warehouse:
    if warehouse_dir is None:
        return _load_fact(dataset, None, None)
    if not dataset.warehouse(warehouse_dir).star(FACT_TABLE).exists():
        raise FileNotFoundError(f"There is no star in {warehouse_dir}")
    return dataset.warehouse(warehouse_dir)


def _export_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports"


def _build_star(
    dataset: Dataset, output_dir: str | None, load_id: str | None
) -> tuple[Warehouse, DataFrame]:
    load_id = _resolve_load_id(output_dir, load_id)
    warehouse = dataset.warehouse(output_dir)
    with RunLog(warehouse) as log, short_lived_scratch(dataset.spark):
        activities, users, _ = run_concurrently(
            dataset.spark,
            lambda: materialize(dataset.activities().drop("seq", "id"), "activities"),
            lambda: dataset.table("raw_users"),
            lambda: _create_seeded_warehouse(dataset, warehouse.root, with_users=True),
        )
        sizes = loading.load_star(warehouse, activities, users, load_id, log)
        export_star(Star.read(warehouse), _export_dir(warehouse), log)
    return warehouse, sizes


def _flag_new_users(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``is_new`` to ``after``, true for rows that are not in ``before``.

    Spark lists a DataFrame's files when it is created, so ``before`` does not include rows appended later.
    """
    joined = after.join(
        before.withColumn("was_stored", F.lit(True)), after.columns, "left"
    )
    return joined.selectExpr(*after.columns, "was_stored IS NULL AS is_new")
