"""Exactly-once upserts into a plain, partitioned Parquet table from within ``foreachBatch``."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.rows import filter_allowed_values
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.schedule import Schedule


@dataclass(frozen=True)
class UpsertTable:
    """A table maintained by a single stream and partitioned by the last column of ``schema``.

    Use this when each batch touches few partitions, such as days; otherwise see `LayeredTable`. A batch rewrites only
    the affected partitions, staging their new contents next to the checkpoint before overwriting them. A replayed
    batch publishes the staged data unchanged, so its changes are never applied twice.
    """

    table: Table
    schema: StructType
    schedule: Schedule

    @property
    def partition_column(self) -> str:
        return self.schema.names[-1]

    def follow(
        self, changes: DataFrame, keys: Sequence[str], merge_exprs: Mapping[str, str]
    ) -> None:
        """Run a stream of changes, applying `upsert` to each batch."""
        writer = changes.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.upsert(
                batch_id, batch_df, keys, merge_exprs
            )
        )
        self.schedule.run(writer)

    def upsert(
        self,
        batch_id: int,
        changes: DataFrame,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str],
    ) -> None:
        """Upsert ``changes``, which match the table's schema, merging by key with the SQL aggregates ``merge_exprs``."""
        group_columns = list(dict.fromkeys([*keys, self.partition_column]))

        def merge_by_key(df: DataFrame) -> DataFrame:
            return conform_to_schema(
                df.groupBy(*group_columns).agg(*named_exprs(**merge_exprs)), self.schema
            )

        changes = self.schedule.work_table(self.table.spark, "changes").replace(
            merge_by_key(changes)
        )
        self.rewrite(
            batch_id,
            self.partitions_of(changes),
            lambda existing_df: merge_by_key(existing_df.unionByName(changes)),
        )

    def rewrite(
        self,
        batch_id: int,
        partitions: Collection,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which must not leave an existing partition empty."""
        partition_column = self.partition_column
        staging_table = self.schedule.work_table(self.table.spark, "pending")
        if not (
            staging_table.is_committed()
            and staging_table.partition("batch_id", batch_id).exists()
        ):
            if not partitions:
                return
            existing_df = filter_allowed_values(
                self.table.read(self.schema), partition_column, partitions
            )
            updated_df = conform_to_schema(transform(existing_df), self.schema).hint(
                "rebalance", F.col(partition_column)
            )
            staging_table.replace(
                updated_df.withColumn("batch_id", F.lit(batch_id)), ["batch_id"]
            )
        self.table.replace_partitions(
            staging_table.partition("batch_id", batch_id).read(self.schema),
            partition_column,
        )

    def partitions_of(self, df: DataFrame) -> set:
        return set(df.agg(F.collect_set(self.partition_column)).first()[0])
