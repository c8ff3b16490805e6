"""Reference SQL of the jobs.

Some jobs have a plain SQL statement of their result beside their code, as a
``<job>.sql`` file in this folder. The statements are written for DuckDB over
the input tables registered as views under their own names, and the tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every job that has one."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
