"""Helpers for quoting column names and aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns, for ``agg(*named_exprs(n_rows="count(*)"))`` and ``select``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"
