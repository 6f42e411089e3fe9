"""Discovery of jobs and their reference SQL queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from skyledger import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in the job packages that take ``(spark, source)``, by name."""
    modules = [
        import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_queries() -> dict[str, str]:
    """Return the DuckDB reference query for each job that can be expressed in SQL.

    The queries read from views named after the tables.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _JOB_PACKAGES
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda f: f.name
        )
    }


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:2] == ["spark", "source"]
