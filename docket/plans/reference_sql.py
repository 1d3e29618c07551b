"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file beside this module states, in DuckDB's dialect
over the input tables registered as views under their names, what the job of
that name returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to the SQL text that states its result."""
    folder = resources.files(__package__) / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
