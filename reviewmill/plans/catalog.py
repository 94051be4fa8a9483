"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans import (
    cleaning,
    deliveries,
    estimates,
    etl,
    graphs,
    loads,
    lookups,
    models,
    rankings,
    reports,
    requests,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(etl, deliveries, cleaning, tables, loads),
    *(lookups, rankings, requests, reports),
    *(streams, estimates, graphs, models),
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
