"""Ingestion from the raw lake into the warehouse table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from periapsis.plans import catchup, ingest, lake, loading, maintenance, summaries
from periapsis.queries.common import (
    CLOCK,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    create_seeded_warehouse,
)
from periapsis.sources import inputs
from periapsis.sources.warehouse import Warehouse


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = FIRST_RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Run the daily job (land, load, verify, check) for one date and return the resulting table."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    ingest.run_daily_ingest(
        warehouse, run_date, inputs.read(spark, data_dir, "feed_responses"), clock
    )
    return warehouse.observations.read(full_scan=True)


def catchup_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Backfill every landed date and return the table. Equivalent to running the daily loads in sequence."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    ingest.backfill(warehouse, first, last, clock)
    return warehouse.observations.read(full_scan=True)


def catchup_backfill_idempotent(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Run an idempotent backfill and return the table. Rows outside their run date are inserted only if new."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    ingest.backfill(warehouse, first, last, clock, load=loading.merge_runs)
    return warehouse.observations.read(full_scan=True)


def catchup_load_reports(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill an empty table and return the status and verification results of each daily run."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_feeds")
    ingest.backfill(warehouse, first, last, CLOCK)
    return warehouse.load_reports.read(first, last)


def catchup_quality_reports(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return the results of the five quality checks on the full table after each run of a backfill."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    catchup.backfill_with_run_checks(warehouse, first, last, CLOCK)
    return warehouse.run_checks.read()


def load_added_field(
    spark: SparkSession, data_dir: str, key: str = "orbit_class"
) -> DataFrame:
    """Add a feed key as a column, run a standard backfill with no extra configuration, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    maintenance.add_feed_column(
        warehouse.observations, lake.read_documents(warehouse), key
    )
    reopened_warehouse = Warehouse(spark, warehouse.location, warehouse.database)
    ingest.backfill(reopened_warehouse, clock=CLOCK)
    return reopened_warehouse.observations.read(full_scan=True)


def catchup_resume(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Backfill dates with no successful run, stopping halfway and then resuming, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    load_runs_df = inputs.read(spark, data_dir, "load_runs")
    days_per_step = max(
        1, len(catchup.get_pending_dates(warehouse, load_runs_df, first, last)) // 2
    )
    catchup.resume_backfill(
        warehouse,
        load_runs_df,
        first,
        last,
        clock,
        days_per_step=days_per_step,
        should_stop=lambda: True,
    )
    catchup.resume_backfill(warehouse, load_runs_df, first, last, clock)
    return warehouse.observations.read(full_scan=True)


def rebuild_with_quarantine(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Rebuild the table from the raw lake alone, quarantining invalid input instead of failing that day's load."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_feeds")
    ingest.rebuild(warehouse, clock)
    return warehouse.observations.read(full_scan=True)


def feed_to_daily_summary(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Run the full pipeline (land, load all dates, check, summarise) and return the published daily summary."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations", "raw_feeds")
    ingest.run_pipeline(
        warehouse, inputs.read(spark, data_dir, "feed_responses"), clock
    )
    return summaries.read_summary(warehouse)
