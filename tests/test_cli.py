import pytest

from tallyhouse.cli import main
from tallyhouse.sources import spread_files
from tests.awkward_data import SPEC_FILE
from tests.comparing import assert_rows_equal
from tests.files import SAMPLE_SOURCE_FILES, make_response_line, write_files


@pytest.fixture
def run(spark):
    def invoke_cli(*args, **options):
        argv = [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
        main(argv, spark)

    return invoke_cli


@pytest.mark.parametrize("in_one_run", [True, False])
def test_load_then_query_warehouse(spark, run, tmp_path, warehouse, capsys, in_one_run):
    load_options = {
        "source": write_files(tmp_path / "in", SAMPLE_SOURCE_FILES),
        "specs": SPEC_FILE,
        "warehouse": warehouse.root,
    }
    if in_one_run:
        run("load", **load_options, load_id="a")
    else:
        run("clean", **load_options)
        run("model", warehouse=warehouse.root, load_id="a")
    output_path = str(tmp_path / "answer")
    run(
        "ask",
        "frequent_depositors",
        warehouse=warehouse.root,
        day="2020-03-01",
        more_than=1,
        save=output_path,
    )
    assert_rows_equal(spark.read.csv(output_path, header=True), [("ana", "2")])
    statement = """SELECT USER_ID FROM USERS_DIM MINUS
                   SELECT USER_ID FROM USER_ACTIVITIES_FACT WHERE CURRENCY_ID IS NOT NULL"""
    run("sql", statement, warehouse=warehouse.root)
    stdout = capsys.readouterr().out
    assert "cy" in stdout and "ana" not in stdout
    (tmp_path / "script.sql").write_text(
        "SELECT 1; SELECT * FROM command_line.people WHERE user_id < :before;"
    )
    script_options = {
        "namespace": "command_line",
        "names": "USERS_DIM=people",
        "parameters": "before=b",
    }
    run(
        "script",
        str(tmp_path / "script.sql"),
        warehouse=warehouse.root,
        **script_options,
        save=tmp_path / "results",
    )
    assert_rows_equal(
        spark.read.csv(str(tmp_path / "results" / "2"), header=True), [("ana",)]
    )


def test_ask_exits_when_warehouse_is_missing(run, warehouse):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("ask", "last_login", warehouse=warehouse.root)


def test_monitor_and_backfill_write_same_records(spark, run, tmp_path):
    lines = [
        make_response_line(1, "2020-10-13T00:00:00Z", 99, book="eth_mxn"),
        make_response_line(2, "2020-10-13T00:00:00Z", 98),
    ]
    feed_options = {
        "landing": write_files(tmp_path / "landing", {"0.json": lines}),
        "books": "eth_mxn",
    }
    run(
        "monitor",
        **feed_options,
        output=tmp_path / "live",
        checkpoint=tmp_path / "checkpoint",
    )
    run("backfill", **feed_options, output=tmp_path / "rebuilt")
    monitor_df, backfill_df = (
        spread_files.read_days(spark, str(tmp_path / name))
        for name in ("live", "rebuilt")
    )
    assert_rows_equal(monitor_df.select("book", "spread"), [("eth_mxn", 1)])
    assert_rows_equal(monitor_df, backfill_df)
