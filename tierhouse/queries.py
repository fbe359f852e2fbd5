"""Discovery of named queries: job functions that compute one DataFrame from a folder of feeds."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tierhouse import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions that take `(spark, folder)`, keyed by name. New queries need no registration."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    is_public = not function.__name__.startswith("_")
    return is_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "folder",
    ]
