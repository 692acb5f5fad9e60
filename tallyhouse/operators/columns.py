"""Operators that add, rename, cast or select columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.naming import quoted


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once, so two names can be swapped. Unknown names are ignored."""
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Convert column names to uppercase, leaving values unchanged."""
    return df.toDF(*[name.upper() for name in df.columns])


def with_constant_column(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Add or overwrite a string column with a constant value."""
    return df.withColumn(column, F.lit(value).cast("string"))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matched case-insensitively. Missing columns are null."""
    existing_columns = {name.lower() for name in df.columns}
    select_exprs = []
    for field in schema:
        source_expr = (
            quoted(field.name) if field.name.lower() in existing_columns else "NULL"
        )
        select_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*select_exprs)
