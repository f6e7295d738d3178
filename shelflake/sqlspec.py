"""Load the reference SQL statements that define expected query results.

Each package has a ``sql`` directory with one DuckDB statement per query, written independently of
the Spark code, and the tests compare the two. A statement declares its dependencies with a
``-- uses: a, b`` line and can then query them as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, to run on input table views."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Check whether a statement with this name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in _USES_DIRECTIVE.findall(sql):
        for dependency in line.split(","):
            _add_with_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
