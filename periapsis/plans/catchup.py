"""Catch-up jobs: a resumable backfill, and a backfill that reports quality checks per run.

Overwriting a date partition is idempotent, but appending a run's off-date rows is not. Before a step
modifies the table, it therefore records in `step_appends` the rows with its ingestion timestamp that
those other partitions must end up with, then writes a marker to `step_in_progress`. Each attempt
appends only the rows that are still missing, so retries are safe.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import date_range, collect_distinct_dates, is_in_dates
from periapsis.operators import run_history, runs
from periapsis.operators.quality import CHECK_NAMES
from periapsis.plans import lake
from periapsis.plans.ingest import LoadResult, backfill, run_post_load_checks, load_days
from periapsis.plans.loading import AffectedDates, append_runs, select_stored_columns
from periapsis.records import DATE_COLUMN, Field
from periapsis.session import scale_partitions
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.table import Table
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_pending_dates(
    warehouse: Warehouse, load_runs: DataFrame, first: date, last: date
) -> list[date]:
    """Return the dates in a range with no successful run in either the scheduler's history or the load reports."""
    successful_runs = load_runs.filter("state = 'success'").select("run_date")
    completed_loads = (
        warehouse.load_reports.read(first, last)
        .filter("status IN ('loaded', 'empty')")
        .select("execution_date")
    )
    completed_dates = collect_distinct_dates(
        successful_runs.union(completed_loads), "run_date"
    )
    return [day for day in date_range(first, last) if day not in completed_dates]


def resume_backfill(
    warehouse: Warehouse,
    load_runs: DataFrame,
    first: date,
    last: date,
    clock: datetime | None = None,
    days_per_step: int = 31,
    should_stop: Callable[[], bool] = lambda: False,
) -> LoadResult:
    """Retry any interrupted step, load the pending dates in ascending order, and run the quality checks.

    Progress is checkpointed after each step, so an interruption loses at most `days_per_step` days of work.
    `should_stop` is polled at that point and can end the backfill early, e.g. when its time window closes.
    """
    step_results = []
    if (
        interrupted_step := warehouse.step_in_progress.read()
        .selectExpr("days", "unix_micros(clock)")
        .first()
    ):
        days, clock_micros = interrupted_step
        log.warning("Finishing the interrupted load of %s to %s.", days[0], days[-1])
        step_results.append(
            _run_step(
                warehouse,
                days,
                EPOCH + timedelta(microseconds=clock_micros),
                is_retry=True,
            )
        )
    clock = clock or datetime.now(UTC)
    for days in batched(
        get_pending_dates(warehouse, load_runs, first, last), days_per_step
    ):
        step_results.append(_run_step(warehouse, days, clock, is_retry=False))
        if should_stop():
            break
    reports = [report for step in step_results for report in step.reports]
    return run_post_load_checks(
        warehouse,
        LoadResult(reports, {day for step in step_results for day in step.touched}),
    )


def backfill_with_run_checks(
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    clock: datetime | None = None,
) -> LoadResult:
    """Run `backfill` and write the results of the five quality checks as of each run to `run_checks`.

    The full table is checked only once, at the end. Earlier results are derived from each run's changes.
    """
    table, run_totals = warehouse.observations, []
    days = [
        day
        for day in lake.list_run_dates(warehouse)
        if (first or day) <= day <= (last or day)
    ]
    with ScratchDirectory(warehouse.spark) as scratch:

        def load_and_record_totals(table: Table, batches: DataFrame) -> AffectedDates:
            effect = runs.compute_net_effect(batches)
            stored = table.read_dates(effect.filled | set(days))
            with scale_partitions(warehouse.spark, stored.count() + batches.count()):
                changes = scratch.keep(
                    run_history.changes_by_run(stored, batches, effect.replaced)
                )
            run_totals.append(run_history.totals_by_run(changes))
            return append_runs(table, batches)

        result = backfill(warehouse, first, last, clock, load=load_and_record_totals)
        partition_counts = table.read(full_scan=True).groupBy(
            F.col(DATE_COLUMN).alias("execution_date")
        )
        partition_counts = scratch.keep(
            partition_counts.agg(F.count("*").alias("final_date_rows"))
        )
        final_counts = {
            name: result.failed_checks.get(check, 0)
            for name, check in zip(run_history.COUNT_COLUMNS, CHECK_NAMES)
        }
        final_counts["table_rows"] = partition_counts.agg(
            F.zeroifnull(F.sum("final_date_rows"))
        ).first()[0]
        load_reports = warehouse.load_reports.read_dates(
            [report.execution_date for report in result.reports]
        )
        warehouse.run_checks.overwrite(
            run_history.run_reports(
                load_reports, run_totals[0], final_counts, partition_counts
            )
        )
    return result


def _run_step(
    warehouse: Warehouse, days: Sequence[date], clock: datetime, is_retry: bool
) -> LoadResult:
    def load_idempotently(table: Table, batches: DataFrame) -> AffectedDates:
        effect = runs.compute_net_effect(batches)
        rows = select_stored_columns(table, effect.rows)
        is_replaced = is_in_dates(DATE_COLUMN, effect.replaced)
        stored = select_stored_columns(table, table.read_dates(effect.appended))
        same_timestamp_rows = stored.filter(F.col("ingestion_timestamp") == clock)
        for key in table.layout.feed_keys:
            warehouse.step_appends.add_column(Field(key, "string"))
        if not is_retry:
            warehouse.step_appends.overwrite(
                rows.filter(~is_replaced).union(same_timestamp_rows)
            )
            marker = warehouse.spark.range(1).select(
                F.lit(list(days)).alias("days"), F.lit(clock).alias("clock")
            )
            warehouse.step_in_progress.overwrite(marker)
        expected_rows = select_stored_columns(table, warehouse.step_appends.read())
        missing_rows = expected_rows.exceptAll(same_timestamp_rows)
        with scale_partitions(
            warehouse.spark, expected_rows.union(same_timestamp_rows).count()
        ):
            return table.replace_dates(
                rows.filter(is_replaced).union(missing_rows),
                effect.replaced,
                effect.filled,
            )

    result = load_days(warehouse, days, clock, load=load_idempotently, check=False)
    warehouse.step_in_progress.clear()
    return result
