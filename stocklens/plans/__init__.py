"""Analyses composed from the operators, and the SQL that states their results.

A ``<name>.sql`` file next to these modules holds standard SQL (run by DuckDB
in the tests) that computes the same result as the analysis ``<name>`` over
the Parquet tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement that computes analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
