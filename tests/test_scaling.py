"""Scalability tests for query plans, partition balance under key skew, and scratch storage."""

import io
import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import scratch
from tallyhouse.market import series
from tallyhouse.operators.joins import as_of_join, lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    SKEW_THRESHOLD_SETTING,
    is_broadcastable,
)
from tallyhouse.plans import dataset, sql
from tallyhouse.plans.catalog import JOBS
from tallyhouse.plans.dataset import Dataset
from tallyhouse.reports import quality, risk
from tallyhouse.star import questions
from tallyhouse.star.loading import load_activities
from tallyhouse.star.model import Star, union_activities
from tests.comparing import assert_rows_equal, rows_of, run_sql
from tests.counters import counting


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_largest_partition_share(df: DataFrame, column: str) -> float:
    partition_stats_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(column))
    )
    sizes = [row[1] for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_key(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(SKEW_THRESHOLD_SETTING, "200")
    df = session.range(20_000)
    return df.selectExpr(
        "id", "string(id div 20000) AS key", "timestamp_seconds(id div 20000) AS at"
    )


def test_running_totals_distribute_skewed_key_across_partitions(one_key):
    assert (
        get_largest_partition_share(
            add_running_columns(
                one_key, ["key"], ["at", "id"], totals={"total": F.col("id")}
            ),
            "total",
        )
        < 0.1
    )


def test_as_of_join_distributes_skewed_key_and_timestamp_across_partitions(one_key):
    joined_df = as_of_join(
        one_key,
        one_key.toDF("seq", "key", "since"),
        ["key"],
        "at",
        "since",
        tie_break="seq",
    )
    assert get_largest_partition_share(joined_df, "since") < 0.2


@pytest.mark.parametrize("key", ["key", "nullif(key, '0')"])
def test_lookup_join_distributes_skewed_or_null_key_across_partitions(one_key, key):
    lookup_df = one_key.filter("id = 0").selectExpr("key", "id AS value")
    joined_df = lookup_join(
        one_key.withColumn("key", F.expr(key)), lookup_df, ["key"], "id", "left"
    )
    assert get_largest_partition_share(joined_df, "value") < 0.2


def test_single_wide_spread_run_is_distributed_across_partitions(one_key):
    wide_quotes_df = one_key.selectExpr(
        "id AS seq",
        "key AS book",
        "timestamp_seconds(id) AS captured_at",
        "9D AS spread",
    )
    assert (
        get_largest_partition_share(
            series.number_wide_runs(wide_quotes_df, ["book"], F.lit(True), 5), "run_no"
        )
        < 0.1
    )
    assert_rows_equal(
        series.alert_episodes(wide_quotes_df).select("first_seq", "n_quotes"),
        [(0, 20_000)],
    )


def test_only_tables_within_size_limit_are_broadcastable(spark):
    small_df, large_df = (
        spark.range(size).selectExpr("xxhash64(id) AS key")
        for size in (1_000, 2_000_000)
    )
    assert is_broadcastable(
        scratch.materialize(small_df, "few")
    ) and not is_broadcastable(scratch.materialize(large_df, "many"))


def test_burst_of_identical_transfers_avoids_join_explosion(spark):
    burst_df = spark.range(20_000).selectExpr(
        "id",
        "string(id) AS user_id",
        "if(id < 10000, 'withdrawal', 'deposit') AS event_name",
        "timestamp_seconds(0) AS event_timestamp",
        "'btc' AS currency",
        "1 AS amount",
    )
    assert (
        risk.transfer_links(union_activities([burst_df]), minutes=30).count() == 20_000
    )
    assert_rows_equal(
        risk.linked_accounts(union_activities([burst_df])).drop("user_id").distinct(),
        [("0", 20_000)],
    )
    rapid_withdrawals_df = risk.rapid_withdrawals(
        union_activities([burst_df.withColumn("user_id", F.lit("robot"))])
    )
    assert_rows_equal(
        rapid_withdrawals_df.groupBy("n_deposits").count(), [(10_000, 10_000)]
    )


@pytest.mark.parametrize(
    "job",
    ["activity_zero_as_null", "amount_reconciliation", "top_depositors", "last_login"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    plan = get_query_plan(JOBS[job](spark, awkward_dir))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [row_number()")
        > 0
    )


@pytest.mark.parametrize(
    "job", ["spread_bars", "feed_health", "order_book_depth", "order_book_levels"]
)
def test_filters_do_not_reparse_json_body(spark, awkward_dir, job):
    parse_nodes = [
        line
        for line in get_query_plan(JOBS[job](spark, awkward_dir)).splitlines()
        if "parseJson" in line
    ]
    assert (
        len(parse_nodes) == 1
        and "Project" in parse_nodes[0]
        and parse_nodes[0].count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "last_login",
        "deposit_total_by_currency",
        "approx_heavy_users",
        "linked_accounts",
    ],
)
def test_all_joins_are_equi_joins(spark, awkward_dir, job):
    assert not re.search(
        "NestedLoop|Cartesian", get_query_plan(JOBS[job](spark, awkward_dir))
    )


def test_single_day_query_prunes_fact_table_scan(spark, awkward_dir, warehouse):
    load_activities(warehouse, Dataset(spark, awkward_dir).transactions(), "1")
    plan = get_query_plan(
        questions.deposit_total_by_currency(Star.read(warehouse), date(2020, 10, 12)),
        "formatted",
    )
    assert re.search(
        r"PartitionFilters: .*EVENT_MONTH#\d+ >= 2020-10-01", plan, re.IGNORECASE
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(EVENT_TIMESTAMP", plan)
    assert "USER_ID" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job", ["active_users_on_day", "deposit_total_by_currency", "withdrawal_currencies"]
)
def test_single_day_query_reads_only_id_and_seq_from_other_days(
    spark, awkward_dir, job, monkeypatch
):
    day_plans = []
    monkeypatch.setattr(
        dataset,
        "materialize",
        lambda df, label: day_plans.append(get_query_plan(df, "formatted"))
        or scratch.materialize(df, label),
    )
    history_scans = re.findall(
        r"Location: .*raw_.*\n(?:Pushed.*\n)?ReadSchema: (.*)",
        get_query_plan(JOBS[job](spark, awkward_dir), "formatted"),
    )
    assert set(history_scans) == {"struct<seq:bigint,id:bigint>"}
    [day_plan] = day_plans
    assert all(
        "GreaterThanOrEqual(event_timestamp" in line
        for line in re.findall("PushedFilters.*", day_plan)
    )
    assert "PushedFilters" in day_plan and "Exchange" not in day_plan


def test_step_tables_are_counted_without_rescanning(spark, data_dir):
    n_raw = sum(df.count() for df in Dataset(spark, data_dir).raw().values())
    with counting(spark) as metrics:
        sizes = rows_of(JOBS["cleaning_step_tables"](spark, data_dir))
    assert_rows_equal(run_sql(sql.statement("cleaning_step_tables"), data_dir), sizes)
    # Raw rows are read twice (counted for the log, then cleaned); each later step reads the previous step's table.
    expected_rows_read = 2 * n_raw + sum(
        n_rows for name, n_rows, _ in sizes if not name.endswith("FINAL")
    )
    assert metrics["rows_read"] - expected_rows_read < min(
        n_rows for _, n_rows, _ in sizes
    )


@pytest.mark.parametrize(
    "value",
    ["'short'", "repeat('z', 9000)", "struct(id, id + 1, id + 2)", "double('NaN')"],
)
def test_clean_table_sizes_are_exact_regardless_of_column_values(
    spark, warehouse, value
):
    columns = (
        f"if(id < 4, {value}, NULL) AS value",
        "nullif(id % 2, 0) AS id",
        "string(NULL) AS `the.note`",
    )
    df = spark.range(10, numPartitions=3).selectExpr(*columns)
    tables = {"FULL": df, "EMPTY": df.filter("false")}
    stored_tables = {
        name: warehouse.clean(name).replace(df) for name, df in tables.items()
    }
    original_conf = spark.conf.getAll
    assert_rows_equal(
        quality.clean_table_sizes(warehouse, stored_tables),
        [("FULL", 10, 21), ("EMPTY", 0, 0)],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", ["rapid_withdrawals", "upsert_dimensions"])
def test_jobs_recover_from_lost_shuffle_output(spread_out, awkward_dir, job):
    spark_env = spread_out._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: JOBS[job](spread_out, awkward_dir).toArrow())
        for _ in range(8):
            wait([future], timeout=1)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(future.result(), run_sql(sql.statement(job), awkward_dir))


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(scratch.materialize(spark.range(1), "test").inputFiles()[0]).path
        )

    existing_file = write_scratch_file()
    with scratch.short_lived_scratch(spark):
        scoped_file = write_scratch_file()
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not scoped_file.exists()
    )


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, default: {"spark.checkpoint.dir": str(tmp_path)}[key],
    )
    assert scratch.scratch_dir(spark, "test").startswith(f"file:{tmp_path}/")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_dir(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
