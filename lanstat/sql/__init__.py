"""Reference SQL for the named reports, one file per report.

Each file states in plain SQL (DuckDB dialect) what the report of the same
name in ``lanstat.queries`` returns, over views named like the stored
tables.  The test suite runs both and compares them; the files are a
specification, not the implementation.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__name__).joinpath(name + ".sql").read_text(encoding="utf-8")
