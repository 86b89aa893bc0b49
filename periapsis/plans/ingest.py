"""Ingest landed documents into the warehouse table: the daily job, the backfill and the end-to-end pipeline."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import date_range, collect_distinct_dates, is_in_dates
from periapsis.operators import feed, monitoring
from periapsis.operators.runs import IS_ON_DATE
from periapsis.plans import checks, lake, summaries
from periapsis.plans.layouts import ensure_layout
from periapsis.plans.loading import (
    Loader,
    AffectedDates,
    append_runs,
    merge_runs,
    restart_with_runs,
)
from periapsis.records import DATE_COLUMN
from periapsis.session import run_concurrently, scale_partitions
from periapsis.sources.inputs import repartition_small_scan
from periapsis.sources.scratch import ScratchDirectory
from periapsis.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadVerificationError(RuntimeError):
    """Raised when the table's contents don't match the expected rows after a load."""


@dataclass(frozen=True)
class LoadReport:
    """The outcome of one date's run: 'loaded', 'empty', 'failed' or 'missing'. Only loaded runs have metrics."""

    execution_date: date
    status: str
    batch_rows: int | None
    records_loaded: int | None
    unique_neos: int | None
    hazardous_count: int | None
    closest_approach_km: float | None

    @property
    def has_run(self) -> bool:
        return self.status in ("loaded", "empty")


@dataclass(frozen=True)
class LoadResult:
    reports: list[LoadReport]
    touched: AffectedDates
    failed_checks: dict[str, int] = field(default_factory=dict)


def load_days(
    warehouse: Warehouse,
    days: Collection[date],
    clock: datetime | None = None,
    strict: bool = True,
    load: Loader = append_runs,
    check: bool = True,
) -> LoadResult:
    """Load the documents for `days` as if by sequential daily runs, parsing each document only once.

    If `strict` is set, a day with malformed input leaves the table unchanged; otherwise only the malformed
    input is skipped. Either way it is written to `feed_quarantine`. `clock` is the ingestion timestamp and
    defaults to now. The affected partitions are read back, and missing rows raise `LoadVerificationError`.
    Reports are written last, so a stored report means that its day is complete. If `check` is set, the
    five quality checks run on the full table.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        return load_parsed(
            warehouse,
            scratch.keep(parse_days(warehouse, days)),
            days,
            clock,
            strict,
            load,
            check,
        )


def parse_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Parse the documents for `days`, including any feed keys that were added to the table."""
    lake.finish_purge(warehouse)
    documents = repartition_small_scan(
        lake.read_documents(warehouse, days).select("file_name", "run_date", "payload")
    )
    return feed.parse_documents(documents, warehouse.observations.layout.feed_keys)


def load_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    days: Collection[date],
    clock: datetime | None = None,
    strict: bool = True,
    load: Loader = append_runs,
    check: bool = True,
) -> LoadResult:
    """Load the materialized output of `parse_days`. See `load_days` for details."""
    table, clock = warehouse.observations, clock or datetime.now(UTC)
    ensure_layout(table)
    table.finish_rewrite()
    with ScratchDirectory(warehouse.spark) as scratch, scale_partitions(
        warehouse.spark, parsed.count()
    ):
        reports_df = scratch.keep(monitoring.load_reports(parsed, days, strict))
        reports = [LoadReport(*row) for row in sorted(reports_df.collect())]

        loaded_dates = [
            report.execution_date for report in reports if report.status == "loaded"
        ]
        feed_key_exprs = (
            f"added[{index}] AS `{key}`"
            for index, key in enumerate(table.layout.feed_keys)
        )
        batches = (
            feed.records(
                parsed, "run_date", "unix_date(run_date) AS run_order", *feed_key_exprs
            )
            .filter(is_in_dates("run_date", loaded_dates))
            .withColumn("ingestion_timestamp", F.lit(clock))
        )
        affected_dates, _ = run_concurrently(
            warehouse.spark,
            lambda: load(table, batches),
            lambda: lake.quarantine_rejects(warehouse, parsed, days),
        )
        result = LoadResult(reports, affected_dates)
        result, *_ = run_concurrently(
            warehouse.spark,
            lambda: run_post_load_checks(warehouse, result) if check else result,
            lambda: _verify(
                table.read_dates(affected_dates | set(loaded_dates)),
                batches,
                loaded_dates,
                clock,
                load is merge_runs,
            ),
            lambda: summaries.refresh_existing_summaries(warehouse, affected_dates),
        )
        warehouse.load_reports.overwrite(reports_df)
    for report in reports:
        log.log(
            logging.INFO if report.status == "loaded" else logging.WARNING, "%s", report
        )
    return result


def run_daily_ingest(
    warehouse: Warehouse,
    run_date: date,
    fetched: DataFrame | None = None,
    clock: datetime | None = None,
    load: Loader = append_runs,
) -> LoadResult:
    """Land the day's `fetched` responses, overwrite its partition, verify the load and run the quality checks.

    Failed checks don't roll back the load.
    """
    if fetched is not None:
        lake.land_responses(
            warehouse, fetched.filter(is_in_dates("run_date", [run_date]))
        )
    return load_days(warehouse, [run_date], clock, load=load)


def run_post_load_checks(warehouse: Warehouse, result: LoadResult) -> LoadResult:
    """Check the full table, reporting under the load's latest successful date, or its latest date if none succeeded."""
    if not result.reports:
        return result
    latest_report = max(
        result.reports, key=lambda report: (report.has_run, report.execution_date)
    )
    return replace(
        result,
        failed_checks=checks.check_table(warehouse, latest_report.execution_date),
    )


def backfill(
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    clock: datetime | None = None,
    strict: bool = True,
    load: Loader = append_runs,
) -> LoadResult:
    """Load and verify the landed days from `first` through `last`, then check the full table.

    If both bounds are given, days without documents are also reported.
    """
    lake.finish_purge(warehouse)
    if first and last:
        days = date_range(first, last)
    else:
        days = [
            day
            for day in lake.list_run_dates(warehouse)
            if (first or day) <= day <= (last or day)
        ]
    return load_days(warehouse, days, clock, strict, load)


def rebuild(warehouse: Warehouse, clock: datetime | None = None) -> LoadResult:
    """Rebuild the table from the raw lake, skipping only malformed input. All existing rows are discarded."""
    if warehouse.observations.dates() and not lake.list_run_dates(warehouse):
        raise ValueError(
            "The raw lake is empty, so a rebuild would only lose the table's rows."
        )
    return backfill(warehouse, clock=clock, strict=False, load=restart_with_runs)


def run_pipeline(
    warehouse: Warehouse, fetched: DataFrame, clock: datetime | None = None
) -> LoadResult:
    """Land all responses, load every day, check the full table and publish the daily summary."""
    lake.land_responses(warehouse, fetched)
    result = backfill(warehouse, clock=clock)
    summaries.refresh_summary(warehouse)
    return result


def _verify(
    stored: DataFrame,
    batches: DataFrame,
    loaded_dates: list[date],
    clock: datetime,
    is_merge: bool,
) -> None:
    """Reconcile the `stored` rows of the affected partitions against the load's batches in a single aggregation.

    Each partition must contain the expected rows for every object; if `is_merge` is set, only each run's
    on-date rows are required. An overwritten partition must contain no extra rows.
    """
    is_replaced = is_in_dates(DATE_COLUMN, loaded_dates)
    retained = batches.filter(~(is_replaced & (F.col(DATE_COLUMN) > F.col("run_date"))))
    source_rows = retained.selectExpr(
        DATE_COLUMN,
        "neo_id",
        "true AS is_offered",
        f"{IS_ON_DATE} OR NOT {is_merge} AS is_owed",
    )
    is_new = F.col("ingestion_timestamp") == clock
    target_rows = stored.filter(is_replaced | is_new).select(
        DATE_COLUMN, F.col("neo_id").cast("string"), is_new.alias("is_new")
    )
    per_object = source_rows.unionByName(target_rows, allowMissingColumns=True).groupBy(
        DATE_COLUMN, "neo_id"
    )
    count_checks = per_object.agg(
        F.expr("count_if(is_owed) > count_if(is_new) AS lacks"),
        F.expr("count(is_new) > count(is_offered) AS exceeds"),
    )
    if mismatched_dates := collect_distinct_dates(
        count_checks.filter(F.col("lacks") | (F.col("exceeds") & is_replaced)),
        DATE_COLUMN,
    ):
        raise LoadVerificationError(
            f"The table doesn't hold what was loaded for {', '.join(sorted(map(str, mismatched_dates)))}."
        )
