"""Publish the star schema as views in the Spark catalog and run SQL scripts against it."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.naming import quoted
from tallyhouse.sources.storage import resolve_hadoop_path
from tallyhouse.sources.tables import Warehouse
from tallyhouse.star.model import SCHEMAS

BUSINESS_QUESTIONS = (files(__package__) / "business_questions.sql").read_text(
    encoding="utf-8"
)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
# Parse the load id from the file path, because partition type inference would read "007" as the number 7.
_LOAD_ID_EXPR = "regexp_extract(_metadata.file_path, '.*/LOAD_ID=([^/]*)/', 1)"


@dataclass(frozen=True)
class StarNames:
    """A namespace, optionally catalog-qualified, and overrides for the default table names."""

    namespace: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        unique_names = {self.qualified(name).lower() for name in SCHEMAS}
        if self.tables.keys() - SCHEMAS.keys() or len(unique_names) < len(SCHEMAS):
            raise ValueError(
                f"Only {', '.join(SCHEMAS)} can be named, and each needs a name of its own"
            )

    @classmethod
    def prefixed(cls, namespace: str, prefix: str) -> "StarNames":
        return cls(namespace, {name: prefix + name for name in SCHEMAS})

    @property
    def quoted_namespace(self) -> str:
        return ".".join(map(quoted, self.namespace.split(".")))

    def qualified(self, table: str) -> str:
        return f"{self.quoted_namespace}.{quoted(self.tables.get(table, table))}"


def publish_star(warehouse: Warehouse, names: StarNames) -> None:
    """Create or replace a view for each table. No data is copied, and later loads are visible immediately.

    A table that has not been written yet is published as an empty view; republish after its first write.
    """
    spark = warehouse.spark
    root = resolve_hadoop_path(spark, warehouse.root)[1].toString()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {names.quoted_namespace} LOCATION :path",
        {"path": f"{root}/catalog"},
    )
    for name, schema in SCHEMAS.items():
        table = Warehouse(spark, root).star(name)
        if table.read(schema).isEmpty():
            overrides, source_clause = (
                dict.fromkeys(schema.names, "NULL"),
                "WHERE false",
            )
        else:
            overrides, source_clause = {
                "LOAD_ID": _LOAD_ID_EXPR
            }, f"FROM parquet.{quoted(table.path)}"
        columns = (
            f"CAST({overrides.get(c.name, c.name)} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in schema
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {names.qualified(name)} AS SELECT {', '.join(columns)} {source_clause}"
        )


def run_script(
    spark: SparkSession,
    script: str,
    names: StarNames,
    parameters: Mapping[str, object] | None = None,
) -> list[DataFrame]:
    """Run a read-only SQL script, which may contain comments, and return one DataFrame per statement.

    Reference tables by qualified name or with placeholders such as ``${USERS_DIM}``, which resolve through ``names``.
    ``:name`` markers are bound from ``parameters``. Nothing runs unless every statement parses as a query.
    """
    for table in SCHEMAS:
        script = script.replace(f"${{{table}}}", names.qualified(table))
    statements = [
        text
        for text in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    return [spark.sql(statement, dict(parameters or {})) for statement in statements]
