"""Registry of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingest.queries",
    "ingest.stages",
    "quality.queries",
    "clean.queries",
    "analytics.queries",
    "network.queries",
    "models.queries",
    "streaming.queries",
)


def queries(*module_names: str) -> dict[str, Query]:
    """Return the public functions defined in the given modules (default: ``QUERY_MODULES``), keyed by name."""
    registry = {}
    for module in (
        import_module(f"layover.{name}") for name in module_names or QUERY_MODULES
    ):
        module_functions = [
            value
            for value in vars(module).values()
            if inspect.isfunction(value) and value.__module__ == module.__name__
        ]
        registry |= {
            function.__name__: function
            for function in module_functions
            if not function.__name__.startswith("_")
        }
    return registry
