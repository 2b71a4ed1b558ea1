"""Discovery of predefined queries by name, for the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "jobs",
    "plans",
    "sources",
    "records",
    "quality",
    "reports",
    "analytics",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries: dict[str, Query] = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"macroseries.{package}.queries")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                queries[name] = member
    return queries
