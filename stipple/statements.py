"""Reference SQL queries for job results, in DuckDB's dialect.

They are written for clarity, not for scale, and read the input tables as views of the same names.
Tests compare each job's output with the result of its reference query.
"""

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not sql_file or not sql_file.is_file():
        return None
    views_sql = (
        resources.files("stipple.plans") / "sql" / "shared_views.sql"
    ).read_text("utf-8")
    return f"{views_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
