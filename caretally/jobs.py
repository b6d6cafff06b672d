"""Job discovery. A job takes a SparkSession and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "tables",
    "statistics",
    "plans",
    "analysis",
    "quality",
    "incremental",
    "streaming",
)

Job = Callable[..., DataFrame]


def discover_jobs(packages: Iterable[str] = PACKAGES) -> dict[str, Job]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"caretally.{package}.queries") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
