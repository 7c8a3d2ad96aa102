"""Named jobs: each reads input tables from a folder and returns a DataFrame.

Beside them, ``sql/<job>.sql`` states in plain SQL (DuckDB dialect, tables as
views under their own names) what a job returns, where that can be stated
exactly. The tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when there is none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
