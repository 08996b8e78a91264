"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file computes the same table as the query ``NAME``
over views named after the input tables. The files serve as independent
checks of the Spark plans; they are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every bundled reference file."""
    folder = resources.files("cohortclimate.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
