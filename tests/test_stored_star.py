"""Tests for a star schema persisted across jobs: incremental loads, failed loads, member merges and published views."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tallyhouse.plans import questions, sql
from tallyhouse.plans import star as jobs
from tallyhouse.plans.dataset import Dataset
from tallyhouse.run_log import RunLog
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star import loading
from tallyhouse.star.merging import merge_members
from tallyhouse.star.model import FACT_TABLE, Star, union_activities
from tallyhouse.star.publishing import StarNames, publish_star, run_script
from tests.awkward_data import write_edge_case_tables
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture
def load(spark, warehouse):
    def load_deposits(
        load_id: str, *currencies: str, target: Warehouse = warehouse
    ) -> None:
        rows = [
            ("deposit", currency, f"2020-{month:02}-01T00:00:00Z")
            for month, currency in enumerate(currencies, 1)
        ]
        df = spark.createDataFrame(
            rows, "event_name string, currency string, event_timestamp string"
        )
        loading.load_activities(target, union_activities([df]), load_id)

    return load_deposits


def read_currency_names(warehouse: Warehouse) -> list[str]:
    return sorted(
        row.currency_name for row in Star.read(warehouse).activities().collect()
    )


def list_fact_files(warehouse: Warehouse, pattern: str = "*") -> list[Path]:
    return sorted(Path(warehouse.star(FACT_TABLE).path).glob(f"*/{pattern}/*.parquet"))


@pytest.mark.parametrize(
    "job", [jobs.load_activity_fact, jobs.build_star, jobs.files_to_star]
)
def test_loads_are_incremental_and_retries_are_idempotent(
    spark, awkward_dir, tmp_path, warehouse, job
):
    write_edge_case_tables(tmp_path, seed=8)
    with pytest.raises(ValueError, match="needs a load_id"):
        job(spark, awkward_dir, warehouse.root)
    input_dirs = {"monday": awkward_dir, "tuesday": str(tmp_path)}
    for load_id in "monday", "tuesday", "tuesday":
        result_df = job(spark, input_dirs[load_id], warehouse.root, load_id)
    facts_sql = sql.statement(
        "files_to_star" if job is jobs.files_to_star else "load_activity_fact"
    )
    expected_counts = {
        load_id: run_sql(facts_sql, input_dir).num_rows
        for load_id, input_dir in input_dirs.items()
    }
    assert_rows_equal(
        Star.read(warehouse).tables[FACT_TABLE].groupBy("load_id").count(),
        list(expected_counts.items()),
    )
    if job is jobs.build_star:
        assert_rows_equal(
            result_df,
            [
                (name, n_rows, 0, n_rows)
                for name, n_rows in Star.read(warehouse).row_counts().items()
            ],
        )


def test_daily_briefing_reads_stored_star_without_loading(
    spark, awkward_dir, warehouse, load
):
    load("1", "mxn")
    original_files = list_fact_files(warehouse)
    briefing_df = jobs.star_daily_briefing(
        spark, awkward_dir, date(2020, 1, 1), warehouse.root
    )
    assert_rows_equal(
        briefing_df.filter("measure = 'deposit_currencies'").select("value"), [(1,)]
    )
    assert list_fact_files(warehouse) == original_files


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_single_day_query_deduplicates_across_days(request, frame, tmp_path, session):
    cases = [
        (1, 11, 1),
        (1, 12, 10),
        (2, 12, 100),
        (2, 13, 1),
        (3, 13, -1),
        (3, 12, 1_000),
        (4, 12, -1),
        (4, 12, 5),
    ]
    rows = [
        (seq, id_, datetime(2020, 10, day), amount, "mxn")
        for seq, (id_, day, amount) in enumerate(cases)
    ]
    schema = (
        "seq bigint, id bigint, event_timestamp timestamp, amount int, currency string"
    )
    frame(schema, rows).write.parquet(str(tmp_path / "raw_deposits.parquet"))
    assert_rows_equal(
        questions.deposit_total_by_currency(
            request.getfixturevalue(session), str(tmp_path)
        ),
        [("mxn", 100)],
    )


def test_run_log_records_failed_step_and_successful_retry(spark, awkward_dir):
    n_facts = run_sql(sql.statement("load_activity_fact"), awkward_dir).num_rows
    n_names = run_sql(sql.statement("unresolved_dimension_names"), awkward_dir).num_rows
    runs = [
        [("clean", False, n_facts), ("load_fact", True, None)],
        [
            ("clean", False, n_facts),
            ("extend_dimensions", False, n_names),
            ("load_fact", False, n_facts),
        ],
    ]
    expected = []
    for run_no, steps in enumerate(runs, 1):
        step_entries = [
            entry
            for step, *outcome in steps
            for entry in ((step, "start", False, None), (step, "end", *outcome))
        ]
        entries = [
            ("run", "start", False, None),
            *step_entries,
            ("run", "end", run_no == 1, None),
        ]
        expected += [
            (run_no, entry_no, *entry, entry[2])
            for entry_no, entry in enumerate(entries, 1)
        ]
    columns = [
        "run_no",
        "entry_no",
        "step",
        "status",
        "failed",
        "row_count",
        "message IS NOT NULL",
    ]
    assert_rows_equal(
        jobs.recover_failed_load(spark, awkward_dir).selectExpr(*columns), expected
    )


def test_rejected_reload_preserves_existing_facts(spark, awkward_dir, warehouse, load):
    load("1", "mxn")
    with pytest.raises(loading.IntegrityError, match="CURRENCY_DIM has no id"), RunLog(
        warehouse
    ) as log:
        loading.load_raw_activity(
            warehouse,
            Dataset(spark, awkward_dir).raw_activity(),
            "1",
            log,
            admit_new_names=False,
        )
    assert read_currency_names(warehouse) == ["mxn"]


def test_merge_remaps_existing_and_future_facts_and_skips_unaffected_partitions(
    warehouse, load
):
    load("1", "usd", "xbt", "BTC")
    unaffected_files = list_fact_files(warehouse, "*=2020-01-01")
    for _ in range(2):
        merge_members(
            warehouse, {"currency": {"xbt": "BTC", "BTC": "btc", "absent": "never"}}
        )
    load("2", "xbt")
    assert (
        read_currency_names(warehouse) == ["btc", "btc", "btc", "usd"]
        and unaffected_files[0].exists()
    )
    assert_rows_equal(
        warehouse.star("CURRENCY_DIM").read(),
        [(1, "BTC"), (2, "usd"), (3, "xbt"), (4, "btc")],
    )
    for rules, expected_error in ({"btc": "xbt"}, "circle"), (
        {"xbt": "usd"},
        "has been merged",
    ):
        with pytest.raises(ValueError, match=expected_error):
            merge_members(warehouse, {"currency": rules})


def test_next_load_completes_interrupted_merge(warehouse, load, monkeypatch):
    def truncate_partition_and_fail(self, df, *columns):
        self.partition("LOAD_ID", 1).replace(
            df.drop("LOAD_ID").filter("false"), ["EVENT_MONTH"]
        )
        raise InterruptedError

    load("1", "MXN")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", truncate_partition_and_fail)
        merge_members(warehouse, {"currency": {"MXN": "mxn"}})
    load("2", "usd")
    assert read_currency_names(warehouse) == ["mxn", "usd"]


def test_published_stars_share_database_and_scripts_are_read_only(
    spark, tmp_path, warehouse, load
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    star_names = StarNames.prefixed("side_by_side", "dev_"), StarNames(
        "side_by_side", {FACT_TABLE: "facts"}
    )
    for target_warehouse, view_names in zip((warehouse, other_warehouse), star_names):
        load("007", "mxn", target=target_warehouse)
        publish_star(target_warehouse, view_names)
    load("8", "usd", target=other_warehouse)
    script = """-- One; two.
        SELECT load_id, ';' FROM ${USER_ACTIVITIES_FACT} /* it's; here */;
        SELECT (SELECT count(*) FROM side_by_side.facts), count(*) FROM side_by_side.dev_users_dim; -- The end."""
    assert [
        result_df.collect() for result_df in run_script(spark, script, star_names[0])
    ] == [[("007", ";")], [(2, 0)]]
    with pytest.raises(ParseException):
        run_script(spark, "SELECT 1; DROP VIEW side_by_side.facts", star_names[0])
    with pytest.raises(ValueError, match="a name of its own"):
        StarNames("side_by_side", {FACT_TABLE: "users_dim"})
