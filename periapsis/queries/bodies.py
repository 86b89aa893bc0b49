"""Object-level reports."""

from pyspark.sql import DataFrame, SparkSession

from periapsis.operators import identity, objects
from periapsis.queries.common import observations


def closest_approaches_per_day(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the objects with the smallest miss distance on each date."""
    return objects.closest_per_day(observations(spark, data_dir), count)


def sentry_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every object ever on the impact watch list, with its time listed, closest approach and current status."""
    return objects.sentry_watchlist(observations(spark, data_dir))


def object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per object, with its latest attributes and a summary of its history."""
    return objects.catalog(observations(spark, data_dir))


def hazard_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's hazard classification history as validity periods."""
    return objects.hazard_periods(observations(spark, data_dir))


def new_objects_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning objects per date, with a running total."""
    return objects.new_per_day(observations(spark, data_dir))


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all object ids, grouping those linked by renames."""
    return identity.identity_groups(observations(spark, data_dir))
