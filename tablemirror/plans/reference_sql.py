"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each ``sql/<job>.sql`` file is a statement over the extract's tables registered as views
under their names; it is written independently of the Spark code and is compared with the
job's result as a multiset of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
