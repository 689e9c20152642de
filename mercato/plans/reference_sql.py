"""Reference SQL for the jobs.

Each ``sql/<name>.sql`` file states, over the raw source tables registered as
views under their own names, what the job of that name returns.  The files are
plain SQL (DuckDB dialect) and serve as executable specifications in tests.
"""

from __future__ import annotations

from importlib import resources

# Columns holding the build time of a row; they differ between runs.
AUDIT_COLUMNS = ("loaded_at", "updated_at")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("mercato.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return (resources.files("mercato.plans") / "sql" / f"{name}.sql").read_text()
