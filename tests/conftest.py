import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tallyhouse.operators.sizing import BROADCAST_LIMIT_SETTING, SKEW_THRESHOLD_SETTING
from tallyhouse.session import configure, get_spark, create_local_dataframe
from tallyhouse.sources.tables import Warehouse
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Dates must be UTC regardless of the session time zone, so test in a zone with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs do not benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session that simulates large data: a low skew threshold, no partition coalescing and no broadcast joins."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(SKEW_THRESHOLD_SETTING, "30")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def frame(spread_out):
    """Build a DataFrame from a DDL schema and tuples. Naive timestamps are UTC."""
    return lambda ddl, rows: create_local_dataframe(
        spread_out, rows, StructType.fromDDL(ddl)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
