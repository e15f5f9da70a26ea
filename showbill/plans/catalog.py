"""Job lookup by name, for the command line and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from showbill.plans import (
    acts,
    audiences,
    changes,
    forecasts,
    money,
    publishing,
    quality,
    schedules,
    streams,
)

MODULES = (
    schedules,
    money,
    acts,
    audiences,
    changes,
    quality,
    publishing,
    streams,
    forecasts,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference DuckDB query over views named after the tables, or None if it has no SQL equivalent."""
    sql_dir = resources.files("showbill.plans") / "sql"
    query_file = sql_dir / f"{job_name}.sql"
    common_file = sql_dir / "common_terms.sql"
    return (
        f"{common_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"
        if query_file.is_file()
        else None
    )
