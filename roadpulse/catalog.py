"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = [
    "plans",
    "streaming",
    "ingest",
    "serving",
    "quality",
    "analytics",
    "fusion",
    "network",
    "models",
]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module by name. All take `(spark, data_dir, ...)`."""
    modules = (import_module(f"roadpulse.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
