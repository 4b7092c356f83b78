"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that have a ``queries`` module, in pipeline order.
QUERY_PACKAGES = (
    "plans",
    "decoding",
    "jobs",
    "streaming",
    "warehouse",
    "marts",
    "quality",
    "analytics",
    "graph",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the queries defined in ``package``, keyed by name."""
    module = import_module(f"chaintally.{package}.queries")
    return {
        name: function
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
