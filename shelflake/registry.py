"""Registry of named queries: the public ``(spark, data_dir)`` functions in ``queries`` modules."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "crawl",
    "lake",
    "plans",
    "quality",
    "history",
    "dashboard",
    "advice",
    "matching",
    "models",
    "streaming",
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [
        importlib.import_module(f"shelflake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
