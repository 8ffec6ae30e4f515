"""Jobs and predefined queries, organized by domain.

A *job* takes its tables, paths and settings as arguments. A *query* takes ``(spark, data_dir)``, reads the input
tables in that directory and returns a DataFrame. If a query can be expressed in SQL, the equivalent DuckDB statement
is stored next to its module as ``<query name>.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries(package: str = __name__) -> dict[str, Query]:
    """Discover all queries defined in a package's submodules and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_candidate = (
                function.__module__ == module_info.name
                and not name.startswith(("_", "load_"))
            )
            if is_candidate and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None`` if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
