"""Lossless export of CSV files with headers for downstream systems."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyhouse.functions.dates import EXACT_TIMESTAMP_OPTIONS
from tallyhouse.functions.naming import quoted

# Multiline CSV files are not splittable on read, so keep each file small.
ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    **EXACT_TIMESTAMP_OPTIONS,
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write RFC 4180 files, overwriting ``path`` if ``replace``. Nulls are empty fields; empty strings are ``""``."""
    formatted_decimals = {
        field.name: _format_decimal(field)
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    writer = df.withColumns(formatted_decimals).write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.csv(path, mode="overwrite" if replace else "error")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing if a header or value does not match ``schema``."""
    # Spark reads "" as null when nullValue is empty. An unquoted empty field is null regardless of nullValue.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def _format_decimal(field: StructField) -> Column:
    """Format a decimal in plain notation. Spark would use an exponent below 1e-6, and write zero as ``0E-8``."""
    name = quoted(field.name)
    return F.expr(
        f"if(abs({name}) < 0.000001, format_number({name}, {field.dataType.scale}), string({name}))"
    )
