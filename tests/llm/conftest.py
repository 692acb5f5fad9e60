import pytest
from pyspark.sql.types import StructType

from tallyhouse.operators.sizing import BROADCAST_LIMIT_SETTING, SKEW_THRESHOLD_SETTING
from tallyhouse.session import configure, create_local_dataframe


@pytest.fixture(scope="session")
def small_batches(spark):
    """A session that simulates large data: broadcast joins are disabled, and groups span several Arrow batches."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(SKEW_THRESHOLD_SETTING, "30")
    return session


@pytest.fixture(scope="session")
def table(small_batches):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda ddl, rows: create_local_dataframe(
        small_batches, rows, StructType.fromDDL(ddl)
    )
