"""Reference SQL of the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the operators is DuckDB SQL over the raw
tables (registered as views under their table names). The test suite runs
every file against the same data and compares it with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("accessatlas.operators")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
