"""Reference SQL of the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file computes, in standard SQL over the raw tables
registered as views under their own names, exactly what the job of that name
returns. The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("riskloom.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    folder = resources.files("riskloom.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
