"""Reference SQL statements that define each query's expected result, in DuckDB's dialect.

Each statement is in the `sql` directory next to its query and is written for clarity, not for scale.
Header comments declare its dependencies (`uses`) and may override one statement with another
throughout those dependencies (`with`):

    -- uses: counter_rate
    -- with: landed_samples = punctual_samples
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_find_sql_files())


def compose_query(name: str) -> str:
    """Build a single query over the raw tables, with the statement and its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, {}, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _collect_dependencies(
    name: str, overrides: dict[str, str], ctes: dict[str, str]
) -> None:
    if name in ctes:
        return
    if name in overrides:
        sql = f"-- uses: {overrides[name]}\nSELECT * FROM {overrides[name]}\n"
    else:
        sql = _find_sql_files()[name].read_text(encoding="utf-8")
    overrides = overrides | dict(
        re.findall(r"^-- with: (\w+) = (\w+)$", sql, re.MULTILINE)
    )
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, overrides, ctes)
    ctes[name] = sql
