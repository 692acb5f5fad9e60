"""Keep-first deduplication across a whole stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.naming import named_exprs, quoted
from tallyhouse.operators.sets import union_all
from tallyhouse.streaming.schedule import Schedule


def for_each_deduplicated_batch(
    stream: DataFrame,
    keys: Sequence[str],
    batch_handler: Callable[[DataFrame, int], None],
    schedule: Schedule,
    condition: Column | str = "true",
    partition_by: Sequence[str] = (),
) -> None:
    """Run the stream, calling ``batch_handler`` with each batch's rows for previously unseen keys and the batch ID.

    Within a batch, the row with the lowest ``seq`` is kept; ``dropDuplicates`` would pick an arbitrary row and
    shuffle all duplicates of a key to one task. Here the state store holds only a count per key, partially aggregated
    before the shuffle, and a key is new if all its occurrences so far are in this batch. Duplicates can arrive months
    late, so there is no watermark: state grows with the number of keys, but a batch accesses only its own keys.

    ``batch_handler`` receives materialized rows, partitioned by ``partition_by``. A first occurrence that fails
    ``condition`` still suppresses later duplicates, but is neither stored nor passed to the handler.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in stream.columns if name not in keys
    )
    # Most keys occur only once, so drop counts of 1 to avoid shuffling them along with their rows.
    duplicate_counts = (
        stream.groupBy(*keys)
        .agg(*named_exprs(_copies_ever="count(*)"))
        .filter("_copies_ever > 1")
    )
    work_table = schedule.work_table(stream.sparkSession, "first_copies")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = (
            batch_df.groupBy(*keys)
            .agg(
                *named_exprs(
                    _first=f"min_by(struct({value_columns_sql}), seq)",
                    _is_new="count(seq) = nvl(max(_copies_ever), 1)",
                )
            )
            .filter("_is_new")
            .select(*keys, "_first.*")
        )
        batch_handler(
            work_table.replace(deduplicated_df.filter(condition), partition_by),
            batch_id,
        )

    schedule.run(
        union_all([stream, duplicate_counts])
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
