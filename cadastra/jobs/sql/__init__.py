"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file sits beside the job code and is used by the tests to
check the Spark job on the same tables, registered as views under their
table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
