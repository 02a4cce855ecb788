"""Registry of named queries and their equivalent DuckDB SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlint.plans import (
    checks,
    cleanup,
    employees,
    estimates,
    exports,
    history,
    insights,
    links,
    reports,
    streams,
    trials,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    checks,
    cleanup,
    employees,
    estimates,
    exports,
    history,
    insights,
    links,
    reports,
    streams,
    trials,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to the query with its default parameters, if defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
