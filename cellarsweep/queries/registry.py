"""Registry for looking up runnable queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellarsweep.queries import (
    key_jobs,
    key_reports,
    producers,
    profiles,
    steps,
    streams,
    tags,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    key_jobs,
    key_reports,
    tags,
    producers,
    updates,
    profiles,
    streams,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
