"""Load batches of flat records into the warehouse table.

All runs are applied together, so each date partition is written at most once. Every loader
returns the affected dates, whose summaries are then stale.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import collect_distinct_dates, utc_date
from periapsis.operators import approaches, quality, runs
from periapsis.records import DATE_COLUMN, RECORD_COLUMNS
from periapsis.session import run_concurrently, scale_partitions
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import Table
from periapsis.sources.warehouse import Warehouse

AffectedDates = set[date | None]
# Applies batches to a table. See `operators.runs` for the batch format.
Loader = Callable[[Table, DataFrame], AffectedDates]


def select_stored_columns(table: Table, df: DataFrame) -> DataFrame:
    """Select the columns that the table stores: the flat record plus any added feed keys present in `df`."""
    return df.select(
        *RECORD_COLUMNS, *(key for key in table.layout.feed_keys if key in df.columns)
    )


def append_materialized(table: Table, df: DataFrame) -> int:
    """Append a file-backed DataFrame, scaling partitions to its row count, and return that count."""
    row_count = df.count()
    with scale_partitions(df.sparkSession, row_count):
        table.append(df)
    return row_count


def append_runs(table: Table, batches: DataFrame) -> AffectedDates:
    """Overwrite each run's own date partition and append its off-date rows, which a rerun therefore duplicates.

    An empty run doesn't appear in `batches`, so it deletes nothing.
    """
    effect = runs.compute_net_effect(batches)
    return table.replace_dates(
        select_stored_columns(table, effect.rows), effect.replaced, effect.filled
    )


def merge_runs(table: Table, batches: DataFrame) -> AffectedDates:
    """Overwrite each run's own date partition and append its off-date rows only for new approaches.

    This is idempotent, and rerunning it completes an interrupted load.
    """
    table.finish_rewrite()
    effect = runs.compute_net_effect(batches)
    with ScratchDirectory(table.spark) as scratch:
        new_off_date_rows = scratch.keep(
            runs.find_new_off_date_rows(effect.rows, table.read_dates(effect.appended))
        )
        rows = effect.rows.filter(runs.IS_ON_DATE).unionByName(new_off_date_rows)
        return table.replace_dates(select_stored_columns(table, rows), effect.replaced)


def restart_with_runs(table: Table, batches: DataFrame) -> AffectedDates:
    """Fully refresh the table, like `append_runs` on an empty one. Old rows remain until the new ones are written."""
    effect = runs.compute_net_effect(batches)
    return table.replace_dates(
        select_stored_columns(table, effect.rows), table.dates(), effect.filled
    )


def publish_valid_batches(
    warehouse: Warehouse, batches: DataFrame, load: Loader = append_runs
) -> AffectedDates:
    """Load the staged batches that pass all five checks, and quarantine the others in full in `held_batches`."""
    with ScratchDirectory(warehouse.spark) as scratch:
        check_results = scratch.keep(quality.batch_verdicts(batches))
        checked_batches = batches.join(
            check_results.select("run_id", "published"), "run_id"
        )
        failed_batches = checked_batches.filter("NOT published").drop(
            "published", "run_order"
        )
        affected_dates, *_ = run_concurrently(
            warehouse.spark,
            lambda: load(warehouse.observations, checked_batches.filter("published")),
            lambda: warehouse.held_batches.overwrite(failed_batches),
            lambda: warehouse.batch_verdicts.overwrite(check_results),
        )
    return affected_dates


def build_publication_report(warehouse: Warehouse) -> DataFrame:
    """Return each batch's check results with the table's current row count for its date."""
    check_results = warehouse.batch_verdicts.read()
    stored = warehouse.observations.read_dates(warehouse.batch_verdicts.dates())
    partition_counts = stored.groupBy(F.col(DATE_COLUMN).alias("run_date")).count()
    return check_results.join(partition_counts, "run_date", "left").selectExpr(
        *check_results.columns, "zeroifnull(count) AS final_date_rows"
    )


def upsert(warehouse: Warehouse, staged_records: DataFrame) -> AffectedDates:
    """Update existing approaches and insert new ones. Records with a null key column go to `keyless_records`."""
    table = warehouse.observations
    null_key_records = staged_records.filter(f"NOT {approaches.HAS_KEY}")
    with ScratchDirectory(warehouse.spark) as scratch:
        changes = scratch.keep(approaches.get_latest_staged_records(staged_records))
        affected_dates = collect_distinct_dates(changes, DATE_COLUMN)
        run_concurrently(
            warehouse.spark,
            lambda: table.rewrite(
                affected_dates, lambda stored: approaches.upsert(stored, changes)
            ),
            lambda: warehouse.keyless_records.overwrite(
                null_key_records.withColumn(
                    "ingestion_date", utc_date("ingestion_timestamp")
                )
            ),
        )
    return affected_dates
