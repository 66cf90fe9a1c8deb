"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, written independently in DuckDB's dialect over the input tables
registered as views under their table names.  The tests compare the Spark
query with it; the Spark queries never run this SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every bundled ``.sql`` file."""
    folder = resources.files("placelens.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
