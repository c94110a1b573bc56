"""DuckDB statements that state independently what some jobs return.

Each ``sql/<job>.sql`` file reads the raw tables registered as views under
their own names (``raw_gold``, ``raw_coin``, ``landed_responses``,
``interval_bounds``, ``export_manifest``, ``alert_allow_list``). The test
suite runs them with DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have such a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
