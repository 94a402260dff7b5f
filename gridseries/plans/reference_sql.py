"""Reference SQL texts that state what some queries return.

Each ``*.sql`` file beside the plan modules is named after the query it
describes and reads the landed tables as views of the same names. The tests
run them with DuckDB and compare the Spark results with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
