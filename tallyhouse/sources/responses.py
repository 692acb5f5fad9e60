"""Read and write landed order-book responses: files matching `schemas.RESPONSE`, in JSON Lines by default.

A JSON line without a parseable capture timestamp produces no quote. Its raw text is kept in ``unreadable_line`` so
that the monitor and backfill jobs can quarantine it, which makes changes to the feed's format visible.
"""

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse import schemas
from tallyhouse.functions.dates import EXACT_TIMESTAMP_OPTIONS
from tallyhouse.sources.tables import Table

logger = logging.getLogger(__name__)


def land_responses(responses_df: DataFrame, directory: str) -> None:
    """Append stored responses to a landing directory."""
    responses_df.select(*schemas.RESPONSE.names).write.options(
        **EXACT_TIMESTAMP_OPTIONS
    ).json(directory, mode="append")


def read_responses(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read all responses landed so far."""
    return _load_responses(spark.read, path, file_format)


def stream_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream responses as they land, processing at most ``files_per_batch`` files per micro-batch."""
    return _load_responses(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        path,
        file_format,
    )


def get_quarantine_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of malformed lines found by jobs writing to ``output_dir``, partitioned by ``found_in``."""
    return Table(spark, f"{output_dir}/_quarantine/responses")


def quarantine_unreadable(
    responses_df: DataFrame, output_dir: str, found_in: str
) -> None:
    """If there are malformed lines, overwrite the ``found_in`` quarantine partition with them and log a warning."""
    if "unreadable_line" not in responses_df.columns:
        return
    malformed_df = responses_df.select("unreadable_line").dropna()
    if not malformed_df.isEmpty():
        table = get_quarantine_table(responses_df.sparkSession, output_dir).partition(
            "found_in", found_in
        )
        logger.warning(
            "Responses without a readable time: %d. See %s",
            table.replace(malformed_df).count(),
            table.path,
        )


def _load_responses(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format != "json":
        return reader.load(path, file_format, schemas.RESPONSE)
    response_struct = F.from_json("value", schemas.RESPONSE, {"timeZone": "UTC"})
    # The inline generator prevents Spark from re-parsing the JSON for each filter on its fields.
    parsed_df = (
        reader.text(path)
        .filter("trim(value) != ''")
        .select("value", F.inline(F.array(response_struct)))
    )
    return parsed_df.selectExpr(
        *schemas.RESPONSE.names,
        "if(captured_at IS NULL, value, NULL) AS unreadable_line",
    )
