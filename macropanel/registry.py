"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = [
    "sources",
    "operators",
    "plans",
    "sinks",
    "streaming",
    "audits",
    "analytics",
    "models",
    "steps",
]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries by name. Each takes a session and a data directory, and returns a DataFrame."""
    modules = [import_module(f"macropanel.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
