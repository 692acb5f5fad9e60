"""Batch pipeline tests, from CSV files to the star schema. All files, including malformed lines, are synthetic."""

import gzip
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.batch import load_final_tables, load_directory
from tallyhouse.etl import specs
from tallyhouse.etl.cleaning import clean, clean_and_publish
from tallyhouse.etl.specs import SpecError, read_specs
from tallyhouse.plans import sql
from tallyhouse.plans.cleaning import run_audit_log
from tallyhouse.run_log import TABLE as RUN_LOG
from tallyhouse.run_log import RunLog
from tallyhouse.sources.csv_files import (
    ChangedFileError,
    CsvDirectory,
    RestoredDirectory,
)
from tallyhouse.star import loading
from tallyhouse.star.export import read_export
from tallyhouse.star.model import FACT_TABLE, USERS
from tests.awkward_data import SPEC_FILE
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.files import SAMPLE_SOURCE_FILES, write_files

STANDARD = list(specs.STANDARD_SPECS.values())
LINES_SCHEMA = "seq bigint, folder string, file_name string, line_text string"
RAW_DEPOSIT = "seq bigint, id bigint, event_timestamp timestamp, user_id string, amount int, currency string, tx_status string"


@pytest.fixture
def source(tmp_path) -> CsvDirectory:
    return CsvDirectory(write_files(tmp_path / "in box+1", SAMPLE_SOURCE_FILES))


@pytest.fixture
def deposits(frame):
    cases = [
        (1, 10, "mxn"),
        (1, 99, "mxn"),
        (2, -5, "usd"),
        (2, 5, "usd"),
        (3, None, "btc"),
        (4, 0, ""),
    ]
    cases += [(5, 7, None), (None, 8, "mxn")]
    rows = [
        (seq, id, datetime(2020, 1, 1), "u", amount, currency, "ok")
        for seq, (id, amount, currency) in enumerate(cases)
    ]
    return frame(RAW_DEPOSIT, rows[::-1])


def test_clean_deduplicates_before_filtering_and_fills_null_amounts_with_zero(deposits):
    cleaned_df = clean(deposits, specs.DEPOSIT)
    expected = [(1, 10, "deposit"), (3, 0, "deposit"), (4, 0, "deposit")]
    assert_rows_equal(cleaned_df.select("id", "amount", "event_name"), expected)
    assert_rows_equal(clean(cleaned_df, specs.DEPOSIT), cleaned_df)


@pytest.mark.parametrize("drop_incomplete", [True, False])
@pytest.mark.parametrize("left_out", [None, "dedup", "fill_na", "drop_negatives"])
def test_single_plan_cleaning_matches_stepwise_cleaning(
    deposits, warehouse, left_out, drop_incomplete
):
    steps = tuple(step for step in specs.DEPOSIT.steps if step != left_out)
    spec = replace(specs.DEPOSIT, steps=steps, drop_incomplete=drop_incomplete)
    [final_df] = clean_and_publish(
        deposits, spec, warehouse, RunLog(warehouse)
    ).values()
    assert_rows_equal(clean(deposits, spec), final_df)


def test_enabled_steps_use_fixed_order_and_are_filtered_by_table():
    configured_steps = ("event_name", "drop_negatives", "login_filter", "dedup")
    assert replace(specs.DEPOSIT, steps=configured_steps).enabled_steps == [
        "dedup",
        "drop_negatives",
        "event_name",
    ]
    assert replace(
        specs.DEPOSIT, steps=configured_steps, table_name="REFUND"
    ).enabled_steps == ["dedup"]


def test_bundled_spec_file_matches_standard_specs(spark):
    assert read_specs(spark.read.csv(str(SPEC_FILE), header=True)) == sorted(
        STANDARD, key=lambda spec: spec.file_name
    )


def test_rejects_malformed_rename_columns(spark):
    with pytest.raises(SpecError, match="unreadable rename_columns"):
        read_specs(
            spark.read.csv(str(SPEC_FILE), header=True).withColumn(
                "rename_columns", F.lit("{'a':")
            )
        )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"steps": ("dedupe",)}, "unknown step dedupe"),
        ({"id_column": "number"}, "unknown id column"),
        ({"amount_column": "currency"}, "unknown amount column"),
        ({"amount_column": None}, "need an amount column"),
        ({"table_name": "USERS"}, "more than one spec has the table_name"),
        ({"staging_table_name": "../elsewhere"}, "no plain table name"),
        (
            {
                "table_name": "EVENT",
                "steps": ("column_rename",),
                "renames": {"id": "SEQ"},
            },
            "two columns",
        ),
    ],
)
def test_rejects_invalid_specs_before_writing(source, warehouse, change, complaint):
    with pytest.raises(SpecError, match=complaint):
        load_final_tables(
            source, [specs.USERS, replace(specs.DEPOSIT, **change)], warehouse
        )
    assert not Path(warehouse.root).exists()


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = [f"line {number}" for number in range(1500)]
    source_dir = write_files(
        tmp_path, {"b 1/c%20/x+y.csv": lines[700:], "a.csv": lines[:700]}
    )
    (tmp_path / "z").mkdir()
    (tmp_path / "z" / "packed.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbffirst\r\nlast")
    )
    expected = [("", "a.csv", text) for text in lines[:700]] + [
        ("b 1/c%20", "x+y.csv", text) for text in lines[700:]
    ]
    expected += [("z", "packed.csv.gz", "first"), ("z", "packed.csv.gz", "last")]
    assert_rows_equal(
        CsvDirectory(source_dir).read(session),
        [(seq, *line) for seq, line in enumerate(expected, 1)],
    )


def test_restore_adds_only_missing_files_and_supports_long_names(
    spark, awkward_dir, tmp_path
):
    lines_df = spark.read.parquet(f"{awkward_dir}/source_lines.parquet").replace(
        "Deposit.csv", "выписка" * 60
    )
    directory = RestoredDirectory(str(tmp_path / "restored"))
    directory.restore(lines_df.filter("folder != 'late'"))
    directory.restore(lines_df)
    assert_rows_equal(directory.read(spark), lines_df)


@pytest.mark.parametrize("texts", [["id", "1", "2"], ["id", "9"]])
def test_restore_rejects_appended_or_modified_file(frame, tmp_path, texts):
    def make_archive_df(lines: list[str]):
        return frame(
            LINES_SCHEMA,
            [(seq, "", "users.csv", text) for seq, text in enumerate(lines)],
        )

    directory = RestoredDirectory(str(tmp_path / "restored"))
    directory.restore(make_archive_df(["id", "1"]))
    with pytest.raises(ChangedFileError, match="users.csv"):
        directory.restore(make_archive_df(texts))


def test_csv_load_matches_sql_over_archived_lines(spark, data_dir, tmp_path, warehouse):
    files = {}
    for line in (
        pq.read_table(f"{data_dir}/source_lines.parquet").sort_by("seq").to_pylist()
    ):
        files.setdefault(f"{line['folder']}/{line['file_name']}", []).append(
            line["line_text"]
        )
    specs_df = spark.read.parquet(f"{data_dir}/cleaning_specs.parquet")
    source = CsvDirectory(write_files(tmp_path / "in", files))
    star = load_directory(source, specs_df, warehouse, "1", zero_is_missing=True)
    expected_sql = f"""SELECT * EXCLUDE (user_known)
                   REPLACE (nullif(amount, 0) AS amount, coalesce(user_id, '0') AS user_id)
                   FROM ({sql.statement("files_to_star")})"""
    assert_rows_equal(star.activities(), run_sql(expected_sql, data_dir))


def test_infers_schema_when_none_is_declared(tmp_path, warehouse):
    files = {
        "1/fee.csv": [
            "id,tier,rate,the.note,event_timestamp",
            "1,2,3,NA,2020-01-01 00:00:00",
            "x,2,3,,",
        ],
        "2/fee.csv": ["rate,id,region", "0.5,2,007a"],
    }
    spec = specs.Spec("fee.csv", "FEE", "RAW_FEE", "id", ("dedup",))
    fees_df = load_final_tables(
        CsvDirectory(write_files(tmp_path / "in", files)), [spec], warehouse
    )["FEE"]
    assert dict(fees_df.dtypes) == {
        "SEQ": "bigint",
        "ID": "bigint",
        "TIER": "bigint",
        "RATE": "double",
        "THE.NOTE": "string",
        "REGION": "string",
        "EVENT_TIMESTAMP": "timestamp",
    }
    assert_rows_equal(
        fees_df.select("id", "tier", "rate", "region"),
        [(1, 2, 3.0, None), (2, None, 0.5, "007a")],
    )


def test_run_log_records_step_row_counts_and_retains_earlier_runs(deposits, warehouse):
    logs = RunLog(warehouse), RunLog(warehouse)
    for input_df, log in zip((deposits, deposits.filter("false")), logs):
        with log:
            [final_df] = clean_and_publish(
                input_df, specs.DEPOSIT, warehouse, log
            ).values()
        assert final_df.count() == 3
    assert_rows_equal(
        log.read().select("row_count", "message"), [(0, None)] * 10 + [(None, None)] * 2
    )
    first_run_df = logs[0].read().filter("table_name IS NOT NULL")
    counts = [
        row.row_count
        for row in first_run_df.orderBy("step_no", F.desc("status")).collect()
    ]
    assert counts == [8, 6, 6, 6, 6, 3, 3, 3, 3, 3]


def test_run_log_records_zero_count_when_step_drops_all_rows(frame, warehouse):
    events_df = frame(
        "seq int, id int, event_name string", [(1, 1, "login"), (2, 1, "login")]
    )
    with RunLog(warehouse) as log:
        clean_and_publish(
            events_df, replace(specs.EVENT, login_types=("sms",)), warehouse, log
        )
    assert_rows_equal(
        log.read().filter("step = 'login_filter'").select("status", "row_count"),
        [("start", 1), ("end", 0)],
    )


@pytest.mark.parametrize("in_a_task", [False, True])
def test_failed_job_marks_all_steps_as_failed(spark, deposits, warehouse, in_a_task):
    raw_df = warehouse.raw("RAW_DEPOSIT").replace(deposits)
    failing_id = F.expr("if(seq = 2, raise_error('bad amount'), id)")
    failing_df = (
        raw_df.withColumn("id", failing_id) if in_a_task else raw_df.drop("amount")
    )
    with pytest.raises(Exception, match="amount"), RunLog(warehouse) as log:
        clean_and_publish(failing_df, specs.DEPOSIT, warehouse, log)
    assert_rows_equal(
        log.read().selectExpr("status", "failed", "message LIKE '%amount%'"),
        [("start", False, None), ("end", True, True)] * 6,
    )


def test_keep_steps_attributes_error_only_to_failing_step(deposits, warehouse):
    with pytest.raises(Exception, match="amount"), RunLog(warehouse) as log:
        clean_and_publish(
            deposits.drop("amount"), specs.DEPOSIT, warehouse, log, keep_steps=True
        )
    end_entries_df = log.read().filter("status = 'end'").select("step", "failed")
    assert_rows_equal(
        end_entries_df, [("dedup", False), ("fill_na", True), ("run", True)]
    )


def test_start_entry_is_persisted_before_step_runs(warehouse):
    with RunLog(warehouse) as log, log.step("USERS", "load", rows_in=3):
        entries_df = (
            warehouse.audit(RUN_LOG)
            .read()
            .select("entry_no", "step", "status", "row_count")
        )
        assert_rows_equal(
            entries_df, [(1, "run", "start", None), (2, "load", "start", 3)]
        )


def test_audit_log_row_counts_match_tables(spark, awkward_dir, warehouse):
    entries = (
        run_audit_log(spark, awkward_dir, warehouse.root)
        .orderBy("step_no", F.desc("status"))
        .collect()
    )
    assert len(entries) == 34 and len({row.run_id for row in entries}) == 1
    for table, raw_name in {
        "USERS": "users",
        "EVENT": "events",
        "DEPOSIT": "deposits",
        "WITHDRAWAL": "withdrawals",
    }.items():
        counts = [row.row_count for row in entries if row.table_name == table]
        assert (
            counts[0]
            == spark.read.parquet(f"{awkward_dir}/raw_{raw_name}.parquet").count()
        )
        assert counts[1:-1:2] == counts[2::2]
        assert counts[-1] == warehouse.clean(f"C_{table}_FINAL").read().count()


def test_load_is_idempotent_after_interruption_or_success(
    source, warehouse, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_load() -> dict:
        star = load_directory(
            source, STANDARD, warehouse, "day-1", str(tmp_path / "export")
        )
        return {name: rows_of(df) for name, df in star.tables.items()}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "load_facts", raise_interrupted)
        run_load()
    tables = run_load()
    assert (len(tables[FACT_TABLE]), tables[USERS]) == (6, [("ana",), ("bo",), ("cy",)])
    assert tables["CURRENCY_DIM"] == [(1, "btc"), (2, "mxn")]
    assert run_load() == tables
    exported = read_export(warehouse.spark, str(tmp_path / "export"))
    assert {name: rows_of(df) for name, df in exported.tables.items()} == tables
    assert_rows_equal(
        warehouse.audit(RUN_LOG).read().filter("failed").select("table_name"),
        [(FACT_TABLE,), (None,)],
    )
