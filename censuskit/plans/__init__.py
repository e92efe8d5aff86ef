"""Plans: ingestion, the clean panel, reports, models and runnable jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what the report ``name`` returns, over views named after the tables.

    Tests run it against the same stored tables and compare the rows.
    """
    return resources.files("censuskit.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("censuskit.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
