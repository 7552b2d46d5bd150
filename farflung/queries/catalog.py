"""Registry of built-in queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from farflung.queries import (
    classes,
    covering,
    distances,
    models,
    sites,
    subsets,
    validation,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (validation, classes, distances, sites, covering, subsets, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each query expressible in SQL, keyed by name."""
    sql_files = resources.files("farflung.queries").joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
