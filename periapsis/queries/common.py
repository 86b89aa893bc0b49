"""Shared query helpers: default parameters, input readers and temporary warehouse setup."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from periapsis.plans import lake, loading
from periapsis.session import run_concurrently
from periapsis.sources import inputs
from periapsis.sources.warehouse import Warehouse

FIRST_RUN_DATE = date(2025, 10, 28)
LAST_RUN_DATE = date(2025, 12, 7)
REPORT_DATE = date(2025, 11, 30)
CLOCK = datetime(2025, 12, 9, tzinfo=UTC)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "observations")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed documents, repartitioned so that parsing uses all cores."""
    return inputs.repartition_small_scan(inputs.read(spark, data_dir, "raw_feeds"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a temporary warehouse seeded from the named inputs: 'observations' (table) and/or 'raw_feeds' (lake)."""
    warehouse = Warehouse.temporary(spark)
    loaders = {
        "observations": lambda: loading.append_materialized(
            warehouse.observations, observations(spark, data_dir)
        ),
        "raw_feeds": lambda: lake.upsert_documents(
            warehouse, inputs.read(spark, data_dir, "raw_feeds")
        ),
    }
    run_concurrently(spark, *(loaders[table_name] for table_name in table_names))
    return warehouse
