"""Named queries over a data directory: each is a function ``(spark, data_dir) -> DataFrame``.

A query passes the directory's tables to operators, jobs or streams. Any output is written to a
scratch directory, so the data directory is never modified. Where possible, each query has an
equivalent DuckDB statement (``<NAME>_SQL``) that the tests use as a reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
