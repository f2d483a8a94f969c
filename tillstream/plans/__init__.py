"""Predefined queries over an archive directory: ``query(spark, archive)`` returns a DataFrame.

Queries that write data use a new scratch warehouse and return the data read back from it.
The ``<NAME>_SQL`` constant next to a query is its reference implementation in DuckDB SQL, not
optimized for scale. It serves as the query's specification, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            takes_archive = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "archive",
            ]
            if (
                func.__module__ == module_info.name
                and takes_archive
                and not name.startswith("_")
            ):
                queries[name] = func
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
