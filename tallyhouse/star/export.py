"""CSV export of the star schema, with one directory named after each table."""

from pyspark.sql import SparkSession

from tallyhouse.run_log import RunLog
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_export import read_csv, write_csv
from tallyhouse.star.model import SCHEMAS, Star


def export_star(star: Star, directory: str, run_log: RunLog) -> None:
    """Export every table to CSV, overwriting any previous export."""

    def export_table(name: str) -> None:
        with run_log.step(name, "export"):
            write_csv(star.tables[name], f"{directory}/{name}", replace=True)

    map_concurrently(star.spark, export_table, star.tables)


def read_export(spark: SparkSession, directory: str) -> Star:
    """Load a star schema using only its exported CSV files."""
    return Star(
        {
            name: read_csv(spark, f"{directory}/{name}", schema)
            for name, schema in SCHEMAS.items()
        }
    )
