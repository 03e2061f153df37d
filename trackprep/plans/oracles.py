"""Reference SQL for jobs whose result plain SQL can state, kept beside the jobs as ``.sql``
files.  Tests run them in DuckDB over the same tables and compare."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
