"""Expected-result SQL (DuckDB dialect) that states what some catalog jobs return.

Each ``sql/<job>.sql`` is written straight from a report's definition, over
views named after the tables (``event_log``, ``stored_form_daily``, ...).  The
test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map of job name to its expected-result SQL text."""
    folder = resources.files("eventloom.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
