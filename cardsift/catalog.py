"""Job discovery and lookup of each job's equivalent SQL query."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from cardsift import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "input_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public `(spark, input_dir, ...) -> DataFrame` functions, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has none.

    The query is stored next to the job's module and runs against views of the input tables.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
