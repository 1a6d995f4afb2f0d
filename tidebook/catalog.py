"""Discover the library's queries and index them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def discover_queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir)`` query functions in ``areas`` (default: all), by name."""
    modules = [import_module(f"tidebook.{area}.queries") for area in areas or AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
