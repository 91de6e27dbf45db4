"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("haulwatt.plans", "haulwatt.streaming")


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module whose parameters start with ``(spark, data_dir)``."""
    jobs = {}
    for name, member in vars(module).items():
        is_public = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = member
    return jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from every module in the job packages, keyed by name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs
