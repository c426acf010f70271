"""Reference SQL of the reports whose result plain SQL can state exactly.

Each ``sql/<name>.sql`` file computes, over views named like the raw tables,
what the job of the same name returns; tests run it in an independent
engine and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
