"""Predefined queries over an exported snapshot. Every query takes ``(spark, data_dir)`` and returns a DataFrame.

The snapshot is read-only. Each job that writes gets its own :class:`~vanelog.queries.workspace.Workspace`.

Most queries have a matching ``<NAME>_SQL`` constant: a reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare each query's result against its reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = ("loading", "merging", "dashboard", "audits", "fleet", "weather", "streams")


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
