"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` reads the raw tables as views named after them and
computes the report independently of the Spark plans; the test suite runs
both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one report."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
