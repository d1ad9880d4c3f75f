"""Job discovery.

A job is a public function that takes `(spark, data_dir, ...)` and returns a DataFrame. Any job
defined in a job package is automatically picked up by the CLI and the cross-check tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from scrimlake import analyses, learning, loading, maintenance, models, streaming

JOB_PACKAGES = (loading, maintenance, models, analyses, streaming, learning)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(member).return_annotation is DataFrame
    )
