"""Creating, reading and maintaining the warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periapsis.functions.dates import is_in_dates
from periapsis.operators import distributions
from periapsis.operators.keyed import lookup
from periapsis.plans import layouts, maintenance
from periapsis.queries.common import (
    REPORT_DATE,
    documents,
    observations,
    create_seeded_warehouse,
)
from periapsis.records import DATE_COLUMN
from periapsis.sources import inputs
from periapsis.sources.scratch import materialize
from periapsis.sources.warehouse import Warehouse


def create_table_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a partitioned, clustered table from each valid schema file and list its columns."""
    tables = layouts.create_from_specs(
        Warehouse.temporary(spark), inputs.read(spark, data_dir, "schema_specs")
    )
    return layouts.list_columns(spark, tables)


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 10, 1),
    last: date = date(2025, 10, 31),
) -> DataFrame:
    """Read the stored rows for a date range, using partition pruning."""
    return create_seeded_warehouse(spark, data_dir, "observations").observations.read(
        first, last
    )


def cluster_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the rows to the partitioned, clustered layout and return the size of each cluster."""
    table = Warehouse.temporary(spark).observations
    maintenance.migrate(table, observations(spark, data_dir))
    return distributions.cluster_sizes(table.read(full_scan=True))


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    keep_days: int = maintenance.RETENTION_DAYS,
) -> DataFrame:
    """Drop partitions past the retention period and return each date's row count before and after."""
    table = create_seeded_warehouse(spark, data_dir, "observations").observations

    def count_rows_by_date(alias: str) -> DataFrame:
        return (
            table.read(full_scan=True)
            .groupBy(DATE_COLUMN)
            .agg(F.count("*").alias(alias))
        )

    counts_before_df = materialize(count_rows_by_date("rows_before"))
    expired_dates = maintenance.drop_expired_partitions(table, as_of, keep_days)
    return (
        lookup(counts_before_df, count_rows_by_date("rows_after"), [DATE_COLUMN])
        .fillna(0)
        .withColumn("expired", is_in_dates(DATE_COLUMN, expired_dates))
    )


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the stored table, keeping the most recently loaded row for each approach."""
    table = create_seeded_warehouse(spark, data_dir, "observations").observations
    maintenance.deduplicate(table)
    return table.read(full_scan=True)


def add_feed_column(
    spark: SparkSession, data_dir: str, key: str = "orbit_class"
) -> DataFrame:
    """Add a column backfilled from `key` in the landed documents and return the resulting table."""
    table = create_seeded_warehouse(spark, data_dir, "observations").observations
    maintenance.add_feed_column(table, documents(spark, data_dir), key)
    return table.read(full_scan=True)
