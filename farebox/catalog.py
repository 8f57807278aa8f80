"""Query registry, built from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.analytics import queries as analytics
from farebox.models import queries as models
from farebox.operators import queries as operators
from farebox.plans import queries as plans
from farebox.quality import queries as quality
from farebox.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (plans, operators, quality, streaming, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
