"""Data quality checks and profiling for the warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periapsis.operators import profiling, quality, schema_specs
from periapsis.plans.checks import run_suite
from periapsis.queries.common import FIRST_RUN_DATE, observations
from periapsis.sources import inputs
from periapsis.sources.warehouse import Warehouse


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    execution_date: date = FIRST_RUN_DATE,
    fail: bool = False,
) -> DataFrame:
    """Run the five post-load checks and return the stored report. If `fail` is set, raise when a check fails."""
    warehouse = Warehouse.temporary(spark)
    run_suite(warehouse, observations(spark, data_dir), execution_date, fail)
    return warehouse.quality_reports.read_dates([execution_date]).drop(
        "execution_date", "scope"
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing object id, date or magnitude."""
    return quality.missing_required_fields(observations(spark, data_dir))


def check_negative_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a negative physical measurement."""
    return quality.negative_measurements(observations(spark, data_dir))


def check_diameter_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose minimum diameter exceeds their maximum diameter."""
    return quality.swapped_diameters(observations(spark, data_dir))


def check_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects with more than one record on the same date."""
    return quality.duplicate_objects(observations(spark, data_dir))


def check_load_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return execution dates that have no rows in the table."""
    return quality.missing_loads(
        observations(spark, data_dir), inputs.read(spark, data_dir, "load_runs")
    )


def check_distance_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose three miss distances are inconsistent, which suggests a unit error."""
    return quality.distance_unit_mismatches(observations(spark, data_dir))


def check_epoch_matches_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose approach timestamp does not fall on their partition date."""
    return quality.epoch_date_mismatches(observations(spark, data_dir))


def check_spec_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table's columns, types and nulls against each version of its schema file."""
    return schema_specs.compare_with_table(
        inputs.read(spark, data_dir, "schema_specs"), observations(spark, data_dir)
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level check violations and the share of valid rows per date."""
    return quality.scorecard(observations(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, distinct values, loader defaults and numeric range."""
    return profiling.column_profile(observations(spark, data_dir))
