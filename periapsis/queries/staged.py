"""Loading staged batches into the warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from periapsis.operators import runs
from periapsis.plans import loading, summaries
from periapsis.queries.common import observations, create_seeded_warehouse
from periapsis.sources import inputs


def replay_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged runs and return the table. Each run deletes its date partition and appends its batch."""
    table = create_seeded_warehouse(spark, data_dir, "observations").observations
    loading.append_runs(table, _read_staged_batches(spark, data_dir))
    return table.read(full_scan=True)


def replay_staged_runs_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after each staged run overwrites its date partition and inserts only new rows for other dates."""
    table = create_seeded_warehouse(spark, data_dir, "observations").observations
    loading.merge_runs(table, _read_staged_batches(spark, data_dir))
    return table.read(full_scan=True)


def staged_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each staged run would delete and append, and how many of its rows would be retained."""
    return runs.audit_runs(
        _read_staged_batches(spark, data_dir), observations(spark, data_dir)
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the staged batches that pass all five quality checks, and return each batch's status."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations")
    loading.publish_valid_batches(warehouse, _read_staged_batches(spark, data_dir))
    return loading.build_publication_report(warehouse)


def upsert_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records by approach key and return the resulting table."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations")
    loading.upsert(warehouse, inputs.read(spark, data_dir, "staged_records"))
    return warehouse.observations.read(full_scan=True)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs and return the stored daily summary, refreshing only the affected dates."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations")
    summaries.refresh_summary(warehouse)
    affected_dates = loading.append_runs(
        warehouse.observations, _read_staged_batches(spark, data_dir)
    )
    summaries.refresh_summary(warehouse, affected_dates)
    return summaries.read_summary(warehouse)


def stale_summary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates whose stored summary is stale after the staged runs, detected without opening the table's files."""
    warehouse = create_seeded_warehouse(spark, data_dir, "observations")
    summaries.refresh_summary(warehouse)
    loading.append_runs(warehouse.observations, _read_staged_batches(spark, data_dir))
    return summaries.find_stale_dates(warehouse.observations, warehouse.daily_summary)


def _read_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_records_df, load_runs_df = (
        inputs.read(spark, data_dir, name) for name in ("staged_records", "load_runs")
    )
    return runs.build_staged_batches(staged_records_df, load_runs_df)
