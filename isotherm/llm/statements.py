"""Independent reference implementations of some corpus jobs in DuckDB SQL, written for clarity rather than scale."""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(name: str) -> str:
    """Return the reference SQL for the named job. The query reads from views of the input tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
