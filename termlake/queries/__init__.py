"""Ready-made jobs and reports over a research lake kept as a folder of Parquet tables.

Each takes a session and the folder, and returns a DataFrame. Those that store their result also take the
category to store it in, and otherwise use a new one in the cluster's shared folder.

A constant named ``<QUERY>_SQL`` states the same result in plain DuckDB SQL. The tests hold each query to it.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "profiles",
    "dictionaries",
    "values",
    "indicators",
    "quality",
    "texts",
    "history",
    "calls",
    "catalog",
    "estimates",
    "models",
)


def get_queries_by_name() -> dict[str, Query]:
    """All queries: the public functions of the modules in ``TOPICS``."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
