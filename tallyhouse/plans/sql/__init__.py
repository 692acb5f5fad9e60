"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries favour clarity over speed: they use windows over entire keys and pairwise joins, which the jobs avoid.
The tests compare each job with its reference query. Timestamps in the results are UTC.
"""

import re
from importlib.resources import files

# Shared CTEs in ``views/``, in dependency order: each may reference those listed before it.
_VIEWS = (
    "raw_activity",
    "activities",
    "transactions",
    "logins",
    "known_users",
    "category_names",
    "members",
    "responses",
    "all_quotes",
    "quotes",
    "levels",
    "csv_lines",
    "csv_cells",
    "parsed_lines",
    "final_rows",
)


def statement(job_name: str) -> str:
    """Build a job's self-contained SQL statement, including the views it depends on as CTEs."""
    sql_dir = files(__name__)
    query = (sql_dir / f"{job_name}.sql").read_text(encoding="utf-8")
    ctes = []
    for view in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([query, *ctes])):
            view_sql = (sql_dir / "views" / f"{view}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{view} AS (\n{view_sql})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
