"""DuckDB reference SQL for the queries whose results SQL can state exactly.

Each file in the sql folder computes one query's result from the input
tables registered as views under their own names.  The tests run both and
compare; the SQL is independent of the Spark code, so agreement checks the
plans rather than restating them.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "parcelcast.plans.sql"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(SQL_PACKAGE).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()
