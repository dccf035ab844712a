"""DuckDB reference queries for validating job output on small datasets.

Each query is a ``.sql`` file next to the code it validates. It references input tables by name, and can reference the
result of any other query by that query's file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def cross_check_names() -> list[str]:
    """Return the names of all reference queries, covering both jobs and shared intermediate steps."""
    return sorted(_load_statements())


def cross_check_sql(name: str) -> str:
    """Return a self-contained version of the named query, with its dependencies defined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the query and its transitive dependencies in topological order."""
    direct_deps = (
        token
        for token in re.findall(r"\w+", _load_statements()[name])
        if token in _load_statements()
    )
    return list(
        dict.fromkeys(
            [
                *(query for dep in direct_deps for query in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
