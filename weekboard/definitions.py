"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements favour clarity over scalability: they use unbounded windows and self-joins that the
jobs avoid. The tests compare every job against its statement. A ``-- uses: a, b`` directive in a file
includes the named statements as CTEs, and ``a as b`` substitutes ``a`` for ``b`` in all dependencies
listed after it.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_PACKAGES = ("weekboard.plans", "weekboard.streaming")
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _load_statement(name: str) -> str:
    for package in _SQL_PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name}")


def _collect_dependencies(reference: str, resolved: dict[str, str]) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    if (alias or name) not in resolved:
        statement = _load_statement(name)
        for directive in _USES_DIRECTIVE_PATTERN.findall(statement):
            for dependency in directive.split(", "):
                _collect_dependencies(dependency, resolved)
        resolved[alias or name] = statement
    return resolved


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
