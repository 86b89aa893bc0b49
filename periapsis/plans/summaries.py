"""Keep the stored daily summaries in sync with the warehouse table."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import Dates, collect_distinct_dates
from periapsis.operators import sketches, summary
from periapsis.records import DATE_COLUMN
from periapsis.sources.table import Table
from periapsis.sources.warehouse import Warehouse

FINGERPRINT_COLUMN = "source_files"


def refresh_summary(warehouse: Warehouse, affected_dates: Dates | None = None) -> None:
    """Incrementally refresh `daily_summary`, using `find_stale_dates` if `affected_dates` is not given."""
    _refresh_partitions(
        warehouse.observations,
        warehouse.daily_summary,
        summary.daily_summary,
        affected_dates,
    )


def refresh_sketches(warehouse: Warehouse, affected_dates: Dates | None = None) -> None:
    """Incrementally refresh `daily_sketches`, using `find_stale_dates` if `affected_dates` is not given."""
    _refresh_partitions(
        warehouse.observations,
        warehouse.daily_sketches,
        sketches.daily_sketches,
        affected_dates,
    )


def refresh_existing_summaries(warehouse: Warehouse, affected_dates: Dates) -> None:
    """Refresh any existing summary tables after a change to the observations table."""
    if warehouse.daily_summary.exists():
        refresh_summary(warehouse, affected_dates)
    if warehouse.daily_sketches.exists():
        refresh_sketches(warehouse, affected_dates)


def find_stale_dates(source: Table, target: Table) -> DataFrame:
    """Return the dates whose summary in `target` is stale, with the `cause`: 'new', 'changed' or 'emptied'.

    Each summary row stores a fingerprint of its source files, and a date has changed if its current
    fingerprint differs. This detects changes from any writer, regardless of commit time,
    without opening any data files in `source`.
    """
    current_df = compute_partition_fingerprints(source).toDF(DATE_COLUMN, "present")
    stored_df = target.read().selectExpr(
        DATE_COLUMN, f"{FINGERPRINT_COLUMN} AS summarised"
    )
    cause_sql = """CASE
        WHEN max(summarised) IS NULL THEN 'new'
        WHEN max(present) IS NULL THEN 'emptied'
        WHEN max(present) != max(summarised) THEN 'changed'
    END"""
    combined_df = current_df.unionByName(stored_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(DATE_COLUMN)
        .agg(F.expr(cause_sql).alias("cause"))
        .filter("cause IS NOT NULL")
    )


def compute_partition_fingerprints(
    source: Table, dates: Dates | None = None
) -> DataFrame:
    """Return a fingerprint string per date partition: file count, total bytes and a hash of file names and sizes."""
    agg_exprs = (
        F.count("*"),
        F.sum("length"),
        F.bit_xor(F.xxhash64(F.substring_index("path", "/", -1), "length")),
    )
    return (
        source.data_files(dates)
        .groupBy(DATE_COLUMN)
        .agg(F.concat_ws(" ", *agg_exprs).alias(FINGERPRINT_COLUMN))
    )


def read_summary(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read the stored daily summary metrics, optionally filtered to a date range."""
    return warehouse.daily_summary.read(first, last).drop(FINGERPRINT_COLUMN)


def read_trend(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Return the dashboard trend view, reading the summary only for the date range and its lookback window."""
    summary_df = read_summary(
        warehouse, first - timedelta(days=summary.TREND_DAYS - 1), last
    )
    return summary.compute_trend(summary_df, first, last)


def _refresh_partitions(
    source: Table,
    target: Table,
    summarise: Callable[[DataFrame], DataFrame],
    affected_dates: Dates | None,
) -> None:
    """Recompute affected or missing partitions in `target`, and drop those no longer in `source`."""
    target_dates = target.dates()
    if affected_dates is None and target_dates:
        affected_dates = collect_distinct_dates(
            find_stale_dates(source, target), DATE_COLUMN
        )
    stale_dates = set(affected_dates or ()) | (source.dates() ^ target_dates)
    target.create()
    # List files before reading rows, so a load that commits in between leaves its dates detectably stale, never wrongly marked current.
    source_fingerprints = (
        dict(compute_partition_fingerprints(source, stale_dates).collect())
        if stale_dates
        else {}
    )
    if source_fingerprints:
        source.spark.catalog.refreshTable(source.name)
        map_entries_sql = ", ".join(
            f"'{day or ''}', '{fingerprint}'"
            for day, fingerprint in source_fingerprints.items()
        )
        fingerprint_expr = F.expr(
            f"map({map_entries_sql})[coalesce(string({DATE_COLUMN}), '')]"
        )
        target.overwrite(
            summarise(source.read_dates(source_fingerprints)).withColumn(
                FINGERPRINT_COLUMN, fingerprint_expr
            )
        )
    if stale_dates & target_dates:
        stored_fingerprints = (
            target.read_dates(stale_dates)
            .select(DATE_COLUMN, FINGERPRINT_COLUMN)
            .collect()
        )
        target.drop_dates(
            [
                day
                for day, fingerprint in stored_fingerprints
                if fingerprint != source_fingerprints.get(day)
            ]
        )
