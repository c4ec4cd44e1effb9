"""Predefined queries, each taking a Spark session and the folder that holds the input tables.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and read the result back.
To choose the destination, use the command line or call ``plans`` or ``streaming``.
"""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from courseloom.queries import (
    curriculum,
    demand,
    downloads,
    pages,
    publishing,
    quality,
    scheduling,
)

_MODULES = [publishing, pages, downloads, quality, demand, scheduling, curriculum]


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
