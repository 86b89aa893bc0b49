"""Summaries for dashboards, load monitoring and distributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periapsis.operators import distributions, monitoring, summary
from periapsis.plans import summaries
from periapsis.queries.common import FIRST_RUN_DATE, REPORT_DATE, observations
from periapsis.sources import inputs
from periapsis.sources.warehouse import Warehouse


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily summary, with approximate distinct object counts."""
    return summaries.read_summary(_create_warehouse_with_summary(spark, data_dir))


def daily_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary with exact distinct object counts, for audits."""
    return summary.daily_summary(observations(spark, data_dir), exact=True)


def summary_trend(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 9, 1),
    last: date = REPORT_DATE,
) -> DataFrame:
    """Return the stored daily summary for a date range, with missing dates filled and rolling 7-day metrics."""
    return summaries.read_trend(
        _create_warehouse_with_summary(spark, data_dir), first, last
    )


def monthly_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily metrics to calendar months, including each month's busiest day."""
    return summary.monthly_rollup(observations(spark, data_dir))


def verify_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, object and hazardous row counts and the closest approach for each execution date."""
    execution_dates_df = (
        inputs.read(spark, data_dir, "load_runs")
        .selectExpr("run_date AS execution_date")
        .distinct()
    )
    return monitoring.verify_loads(observations(spark, data_dir), execution_dates_df)


def daily_volumes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Return record, object and hazardous row counts for recent dates, newest first."""
    return monitoring.daily_volumes(observations(spark, data_dir), as_of, days)


def hazardous_on_date(
    spark: SparkSession, data_dir: str, day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return the potentially hazardous approaches on the given date."""
    return monitoring.hazardous_on(observations(spark, data_dir), day)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that arrived early, on time or late for each date."""
    return monitoring.ingestion_lag(observations(spark, data_dir))


def hazard_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by hazard flag, watch-list flag and orbiting body, with all subtotals."""
    return distributions.hazard_breakdown(observations(spark, data_dir))


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of approaches by size class."""
    return distributions.size_distribution(observations(spark, data_dir))


def orbiting_body_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orbiting body's monthly share of approaches, with spelling variants normalised."""
    return distributions.body_distribution(observations(spark, data_dir))


def velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise approach velocities by orbiting body and hazard flag, with exact percentiles."""
    return distributions.velocity_profile(observations(spark, data_dir))


def _create_warehouse_with_summary(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.daily_summary.append(summary.daily_summary(observations(spark, data_dir)))
    return warehouse
