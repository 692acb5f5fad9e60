"""A keyed merge-on-read table with low write amplification, regardless of a batch's key distribution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.sets import union_all
from tallyhouse.schemas import DATE
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.storage import find, write_file
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores changes as Parquet layers and merges them into one row per key on read.

    Layers are compacted like the digits of a binary counter. Version ``v`` consists of one layer per set bit, and
    writes only the layer for its lowest set bit, compacting the lower layers into it. Every other batch therefore
    writes only its own rows, a row is rewritten about log2(batches) times, and a reader opens at most that many
    layers. The layer being written is not part of the previous version, which stays intact if the batch fails.

    ``merge`` maps each non-key column to the SQL aggregate that merges it; if it is empty, the table is append-only.
    ``day_column`` optionally names a date key column, used to partition the layers by month and sort them by day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Mapping[str, str] = field(default_factory=dict)
    day_column: str | None = None

    def read(self, days: Sequence | None = None) -> DataFrame:
        """Return the current rows. If ``days`` is given, prune to their month partitions and filter to those days."""
        return self._folded(self.read_unfolded(days))

    def read_unfolded(self, days: Sequence | None = None) -> DataFrame:
        """Like `read`, but skip the merge and its shuffle: a key has one row per layer that contains it."""
        version, _ = self._latest()
        df = self._layers(
            [level for level in range(version.bit_length()) if version >> level & 1]
        )
        if days is not None:
            months = {day.replace(day=1) for day in days}
            df = df.filter(
                F.col("month").isin(*months) & F.col(self.day_column).isin(*days)
            )
        return conform_to_schema(df, self.schema)

    def apply(self, batch_id: int, changes: DataFrame, is_folded: bool = False) -> None:
        """Merge ``changes``, which match the table's schema, into the table. Replaying the last batch is a no-op.

        Set ``is_folded`` if ``changes`` already has one row per key, so it is aggregated only during compaction.
        """
        version, last_batch_id = self._latest()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of this stream; resume it with its own checkpoint"
            )
        if batch_id == last_batch_id:
            return
        level = (version ^ version + 1).bit_length() - 1
        df = conform_to_schema(changes, self.schema)
        if level or not is_folded:
            df = self._folded(union_all([df, self._layers(range(level))]))
        if self.day_column:
            rebalanced_df = df.withColumn(
                "month", F.trunc(self.day_column, "month")
            ).hint("rebalance", F.col("month"))
            self._layer(level).replace(
                rebalanced_df.sortWithinPartitions("month", self.day_column), ["month"]
            )
        else:
            self._layer(level).replace(df)
        write_file(
            self.spark, f"{self._layer(level).path}/_version-{version + 1}-{batch_id}"
        )

    def _latest(self) -> tuple[int, int]:
        """Return the current version and the ID of the batch that committed it."""
        markers = find(self.spark, f"{self.path}/_layers", "*/_version-*")
        return max(
            (tuple(map(int, marker.split("-")[1:])) for marker in markers),
            default=(0, -1),
        )

    def _layer(self, level: int) -> Table:
        # The directory is hidden so that a plain Parquet reader fails instead of including stale layers.
        return Table(self.spark, f"{self.path}/_layers/{level}")

    def _layers(self, levels: Sequence[int]) -> DataFrame:
        storage_schema = (
            StructType([*self.schema]).add("month", DATE)
            if self.day_column
            else self.schema
        )
        return union_all(
            [self._layer(level).read(storage_schema) for level in levels]
            or [create_local_dataframe(self.spark, [], storage_schema)]
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        if self.merge:
            keys = [name for name in self.schema.names if name not in self.merge]
            df = df.groupBy(*keys).agg(*named_exprs(**self.merge))
        return conform_to_schema(df, self.schema)
