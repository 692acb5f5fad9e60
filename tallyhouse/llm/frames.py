"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import quoted


def quoted_column(name: str, data_type: str | None = None) -> Column:
    """Return the column with this literal name, including any dots, optionally cast to ``data_type``."""
    return F.col(quoted(name)).cast(data_type) if data_type else F.col(quoted(name))


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``temp_columns`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Reverse `pack_columns` and append ``output_columns``, replacing any original columns with the same names."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return rows.selectExpr(*(f"row.{quoted(name)}" for name in fields), *output_columns)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing their unique ``key``, so the result is independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 52))
    # Without this filter, every task would send its own top rows to the final sort, however many tasks there are.
    prefilter = key_hash < (1 << 52) * (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.filter(prefilter).orderBy(key_hash, key).limit(max_rows)
