"""Registry of named queries."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    estimates,
    incremental,
    ingest,
    layers,
    quality,
    reporting,
    risk,
    scoring,
    streams,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    layers,
    quality,
    incremental,
    versions,
    reporting,
    risk,
    streams,
    estimates,
    scoring,
)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return every public function defined in ``modules`` as a query, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
