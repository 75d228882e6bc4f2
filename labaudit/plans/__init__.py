"""Composed models of the audit, from staging views to the facts and reports.

Next to the plan modules lie ``<job>.sql`` files: the same results stated as
plain SQL over the raw tables (registered as views under their own names),
used by the tests as an independent statement of what each job returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have an SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
