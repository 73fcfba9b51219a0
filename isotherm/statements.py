"""Independent reference implementations of the jobs, as DuckDB SQL queries over the input tables.

The statements are stored in the ``sql`` directory next to the jobs. Each can declare dependencies on
others with a ``-- uses: a, b`` directive. They are written for clarity rather than scale.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query with all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_RE.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("isotherm.plans", "isotherm.streaming")
        for file in files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }
