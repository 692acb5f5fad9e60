"""Table size estimation and skew detection, used by operators to choose an execution strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024
SKEW_THRESHOLD_SETTING = "spark.tallyhouse.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 20_000
MAX_SKEWED_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit, estimated from its source file sizes. Triggers no Spark job."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it `is_broadcastable`.

    Larger tables are shuffled, and Spark splits their skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including null keys. Colliding with a skewed key only causes a key to be split too."""
    return F.expr(f"xxhash64({', '.join(keys)})")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight_expr: str = "1"
) -> DataFrame:
    """Return the ``_key_hash`` and number of splits (``_shares``) of each key with too many rows for one task.

    Rows are weighted by ``weight_expr``. The result has at most `MAX_SKEWED_KEYS` rows, so it is safe to collect or
    broadcast. Any key beyond that limit holds under 1/10,000 of the rows and is left unsplit, like a non-skewed key.
    """
    skew_threshold = int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    max_splits = 8 * get_shuffle_partitions(df)
    return (
        df.groupBy(key_hash(keys).alias("_key_hash"))
        .agg(*named_exprs(_rows=f"sum({weight_expr})"))
        .filter(f"_rows > {skew_threshold}")
        .orderBy(F.desc("_rows"), "_key_hash")
        .limit(MAX_SKEWED_KEYS)
        .selectExpr(
            "_key_hash",
            f"least(ceil(_rows / {skew_threshold}), {max_splits}) AS _shares",
        )
    )
