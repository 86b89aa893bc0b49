"""Warehouse table maintenance: migration, compaction, retention, deduplication and schema evolution."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from periapsis.functions.dates import Dates, collect_distinct_dates
from periapsis.operators import approaches, feed_audit
from periapsis.operators.keyed import lookup
from periapsis.plans.loading import AffectedDates, append_materialized
from periapsis.records import DATE_COLUMN
from periapsis.session import scale_partitions
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 3 * 365
SMALL_FILE_BYTES = 4 * 1024 * 1024


def migrate(table: Table, source_df: DataFrame) -> AffectedDates:
    """Copy `source_df` into an empty partitioned and clustered table, and verify the row count."""
    if table.dates():
        raise ValueError(f"{table.name} already holds rows.")
    expected_count = append_materialized(table, source_df)
    actual_count = table.read(full_scan=True).count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{table.name} holds {actual_count} rows instead of {expected_count}."
        )
    return table.dates()


def compact(table: Table, days: Dates) -> AffectedDates:
    """Compact the partitions in `days` where appends left multiple small files. This also restores their clustering."""
    date_column = table.date_column
    table.finish_rewrite()
    small_files = table.data_files(days).filter(f"length < {SMALL_FILE_BYTES}")
    fragmented_dates = collect_distinct_dates(
        small_files.groupBy(date_column).count().filter("count > 1"), date_column
    )
    table.rewrite(fragmented_dates, lambda df: df)
    return fragmented_dates


def drop_expired_partitions(
    table: Table, as_of: date, keep_days: int = RETENTION_DAYS
) -> AffectedDates:
    """Drop partitions dated more than `keep_days` before `as_of`. No rows are read, and null-date rows are retained."""
    expired_dates = {
        day for day in table.dates() if day and day < as_of - timedelta(days=keep_days)
    }
    table.drop_dates(expired_dates)
    log.info("Dropped %d dates from %s.", len(expired_dates), table.name)
    return expired_dates


def deduplicate(table: Table) -> AffectedDates:
    """Keep only the most recently loaded row per approach. A scan of the key columns finds the partitions to rewrite."""
    table.finish_rewrite()
    dates_with_duplicates = collect_distinct_dates(
        approaches.find_duplicate_keys(table.read(full_scan=True)), DATE_COLUMN
    )
    table.rewrite(dates_with_duplicates, approaches.deduplicate)
    return dates_with_duplicates


def add_feed_column(table: Table, documents: DataFrame, key: str) -> None:
    """Add a string column for a feed entry `key` and backfill it with each object's latest value.

    The key is saved in the table's metadata, so later loads from the lake populate it from each row's own entry.
    """
    if not key.isidentifier() or key.lower() in (
        *table.declared.columns,
        "run_date",
        "run_order",
    ):
        raise ValueError(f"{key!r} can't name a new column.")
    with ScratchDirectory(table.spark) as scratch:
        latest_values = scratch.keep(feed_audit.latest_text_per_object(documents, key))
        table.add_feed_key(key)
        with scale_partitions(
            table.spark, table.read(full_scan=True).count() + latest_values.count()
        ):
            table.rewrite(
                table.dates(),
                lambda df: lookup(df.drop(key), latest_values, ["neo_id"]),
            )
