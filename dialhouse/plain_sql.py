"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package keeps them in its `sql` directory. They are written for clarity rather than scale, and the
tests validate the Spark jobs against them. Input tables must be registered as views with the same names.
"""

from __future__ import annotations

from pathlib import Path

_SHARED_DEFINITIONS = Path(__file__).with_name("accepted_rows.sql")


def load_sql(path: Path) -> str:
    """Read a SQL query from a file and prepend the shared definitions it may reference."""
    return f"{_SHARED_DEFINITIONS.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
