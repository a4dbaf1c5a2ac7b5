"""Reference SQL for the jobs, one statement per file, named after the job.

Each statement states in plain SQL what its job returns, over the input tables
registered as views under their names (``agency_figures``, ``feed_lines``,
``report_requests``, ``claims``, ``claim_movements``). The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
