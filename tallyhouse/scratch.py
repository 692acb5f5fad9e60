"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode
from tallyhouse.sources.storage import resolve_hadoop_path
from tallyhouse.sources.tables import Table

_application_dirs: dict[str, str] = {}
_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("short_lived", default=None)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``. It is removed when the application exits, at the latest."""
    return f"{_scoped_scratch_dir.get() or application_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables created in this block to a temporary directory, and delete it on exit.

    DataFrames that read these tables must not be used outside the block.
    """
    file_system, temp_dir = resolve_hadoop_path(spark, scratch_dir(spark, "step"))
    file_system.mkdirs(temp_dir)
    token = _scoped_scratch_dir.set(temp_dir.toString())
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        file_system.delete(temp_dir, True)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is backed by a Parquet table, so downstream steps benefit from column pruning and Spark chooses join
    strategies from its actual size.
    """
    spark = df.sparkSession
    return Table(spark, scratch_dir(spark, label)).replace(df, partition_by)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def application_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory in shared storage. It is deleted on application exit."""
    with _lock:
        scratch_root = _get_scratch_root(spark)
        if scratch_root not in _application_dirs:
            file_system, app_dir = resolve_hadoop_path(
                spark, f"{scratch_root}/tallyhouse-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(app_dir)
            file_system.deleteOnExit(app_dir)
            _application_dirs[scratch_root] = app_dir.toString()
        return _application_dirs[scratch_root]
