"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierlake.queries import (
    branching,
    history,
    ingestion,
    layers,
    layouts,
    profiling,
    quality,
    runs,
    uploads,
)

QUERY_MODULES = (
    ingestion,
    layers,
    layouts,
    runs,
    profiling,
    quality,
    branching,
    history,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
