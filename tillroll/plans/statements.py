"""Loader for the reference SQL that DuckDB runs on the same input tables to validate query results.

A file may start with a header such as `-- uses: line_feed as feed, sales`. The listed files and
their transitive dependencies are prepended as common table expressions (CTEs).
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PREFIX = "-- uses: "


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the complete SQL for a query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_sql(file_stem: str) -> str:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for entry in header.removeprefix(_USES_PREFIX).split(", "):
                dependency, _, alias = entry.partition(" as ")
                ctes.setdefault(alias or dependency, resolve_sql(dependency))
        return sql

    ctes["answer"] = resolve_sql(name)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM answer"
