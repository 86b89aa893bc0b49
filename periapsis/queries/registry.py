"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from periapsis.queries import (
    bodies,
    checks,
    estimates,
    ingestion,
    raw_lake,
    reports,
    staged,
    streams,
    tables,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        raw_lake,
        staged,
        tables,
        checks,
        reports,
        bodies,
        estimates,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
