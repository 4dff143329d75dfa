"""The shop's jobs, one function per report or pipeline.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the raw
tables, and returns a DataFrame.  Reference SQL for a job, where its result
can be stated in SQL, sits beside the code as ``<job>.sql`` in the job's package.
"""

from __future__ import annotations

from importlib import resources


_SQL_PACKAGES = ("tidemark.plans", "tidemark.streaming")


def _sql_files() -> dict[str, object]:
    found = {}
    for pkg in _SQL_PACKAGES:
        try:
            root = resources.files(pkg)
        except ModuleNotFoundError:
            continue
        for p in root.iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name`` (over views named like the tables)."""
    return _sql_files()[name].read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that ship reference SQL."""
    return sorted(_sql_files())
