"""Registry of all queries: functions that take a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_PACKAGES = (
    "plans.ingest",
    "plans.models",
    "plans.build",
    "plans.steps",
    "plans.quality",
    "plans.reports",
    "plans.changes",
    "plans.evolution",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"bestiary.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
