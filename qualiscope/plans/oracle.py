"""Reference SQL for DuckDB, one ``sql/<query>.sql`` file per query.

Each file states in plain SQL what its query returns, over the feed tables
registered as views under their own names.  The test-suite runs both and
compares them; queries whose result SQL cannot state have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Every ``sql/<query>.sql`` file, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
