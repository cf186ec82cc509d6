"""Registry of built-in jobs and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_JOB_PACKAGES = (
    "plans.lake",
    "plans.ingest",
    "plans.incremental",
    "plans.subscriptions",
    "plans.quality",
    "plans.dashboard",
    "plans.features",
    "plans.analytics",
    "streaming",
    "models",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in a module that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all of the video service's ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"viewmere.{package}.queries") for package in _JOB_PACKAGES
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the library, keyed by the job or shared view it defines."""
    return {path.stem: path for path in sorted(_PACKAGE.rglob("*.sql"))}


def build_job_sql(name: str) -> str:
    """Build a job's reference SQL as a single DuckDB query over views named after the source tables.

    Each SQL file declares its dependencies in a ``-- uses:`` line; these are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
