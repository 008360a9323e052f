"""Expected query results, defined independently in DuckDB SQL over the tables of an extract.

Tests compare each query against the file of the same name in `sql/`. A file may reference the named
relations in `sql/shared/`, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def load_statements() -> dict[str, str]:
    """Load a self-contained statement for each query whose result can be fully expressed in SQL."""
    return {name: with_shared_ctes(sql) for name, sql in _read(_SQL_DIR).items()}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that `query` references, directly or transitively."""
    shared_sql, ctes = _read(_SQL_DIR / "shared"), {}

    def collect_dependencies(sql: str) -> None:
        for name in shared_sql:
            if name not in ctes and re.search(rf"\b{name}\b", sql):
                collect_dependencies(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )


def _read(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text(encoding="utf-8"))
            for entry in sql_files
        )
    )
