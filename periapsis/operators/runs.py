"""Compute the net effect of a series of delete-then-append loads without executing them sequentially.

Each run deletes the table's rows for its `run_date` and appends its batch, which may contain rows for
any date. A row is therefore retained unless a later run with a batch has the row's date as its run
date. `batches_df` holds flattened records with the `run_date` and `run_order` of their run.

DataFrames with one row per run scale with the schedule, not data volume, so windows over them stay small.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.functions.dates import date_sql, epoch_day
from periapsis.operators.keyed import lookup
from periapsis.records import APPROACH_KEY, DATE_COLUMN

IS_ON_DATE = f"{DATE_COLUMN} <=> run_date"
# Sentinel `run_order` for rows that exist in the table before the first run.
MIN_RUN_ORDER = -(2**63)


@dataclass(frozen=True)
class NetEffect:
    """A series of runs reduced to one load: delete the `replaced` dates, then append `rows` for the `filled` dates."""

    rows: DataFrame
    replaced: set[date]
    filled: set[date | None]

    @property
    def appended(self) -> set[date | None]:
        """The dates that receive new rows without being overwritten."""
        return self.filled - self.replaced


def build_staged_batches(staged_df: DataFrame, load_runs_df: DataFrame) -> DataFrame:
    """Join staged records to known runs and add a `run_order` that increases by queue time, then run ID."""
    queued_day = epoch_day(F.unix_seconds("queued_at"))
    run_order = F.shiftleft(queued_day, 32) + F.row_number().over(
        Window.partitionBy(queued_day).orderBy("queued_at", "run_id")
    )
    return staged_df.join(
        load_runs_df.select("run_id", "run_date", run_order.alias("run_order")),
        "run_id",
    )


def compute_net_effect(batches_df: DataFrame) -> NetEffect:
    """Compute the net effect of the runs with a single three-column scan that collects one row per date."""
    events_df = batches_df.selectExpr(
        f"stack(2, run_date, run_order, NULL, {DATE_COLUMN}, NULL, run_order) AS (day, clear, write)"
    )
    latest_events = (
        events_df.groupBy("day").agg(F.max("clear"), F.max("write")).collect()
    )
    last_deletes = {
        day: delete for day, delete, _ in latest_events if delete is not None
    }
    filled_dates = {
        day
        for day, delete, write in latest_events
        if write is not None and (delete is None or write >= delete)
    }

    map_entries = ", ".join(
        f"{date_sql(day)}, {run_order}"
        for day, run_order in sorted(last_deletes.items())
    )
    is_retained = f"coalesce(run_order >= cast(map({map_entries}) AS map<date, bigint>)[{DATE_COLUMN}], true)"
    return NetEffect(batches_df.filter(is_retained), set(last_deletes), filled_dates)


def find_new_off_date_rows(retained_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return a net effect's off-date rows whose approach key is not yet in the table when their run executes.

    `existing_df` holds the table's rows that no run deletes. Among the retained rows, only the earliest
    run to insert each approach key keeps its rows for that key, including any duplicates.
    """
    earliest_runs_df = (
        retained_df.select(*APPROACH_KEY, "run_order")
        .union(existing_df.select(*APPROACH_KEY, F.lit(MIN_RUN_ORDER)))
        .groupBy(*APPROACH_KEY)
        .agg(F.min("run_order").alias("run_order"))
    )
    return lookup(
        retained_df.filter(f"NOT {IS_ON_DATE}"),
        earliest_runs_df,
        [*APPROACH_KEY, "run_order"],
        "left_semi",
    )


def audit_runs(batches_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Report rows deleted, appended and ultimately retained, plus the resulting table size, for each run with a batch.

    Both inputs are pre-aggregated to counts by run and date. Each group is deleted in full by the
    next run for its date.
    """
    run_cols = ("run_order", "run_id", "run_date")
    # A run deletes its run date even if its batch has no rows for it, so emit a zero count for that date.
    appended_df = (
        batches_df.groupBy(*run_cols, DATE_COLUMN)
        .count()
        .selectExpr(
            *run_cols,
            f"stack(2, {DATE_COLUMN}, count, run_date, 0L) AS (day, row_count)",
        )
    )
    initial_df = existing_df.groupBy(F.col(DATE_COLUMN).alias("day")).agg(
        F.count("*").alias("row_count")
    )
    counts_df = (
        appended_df.unionByName(
            initial_df.withColumn("run_order", F.lit(MIN_RUN_ORDER)),
            allowMissingColumns=True,
        )
        .groupBy(*run_cols, "day")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("clears", F.expr("coalesce(day = run_date, false)"))
    )

    date_window = Window.partitionBy("day").orderBy("run_order")
    prior_runs_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    deleted_before = F.max(F.when(F.col("clears"), F.col("written_before"))).over(
        prior_runs_window
    )
    history_df = counts_df.withColumn(
        "written_before", F.zeroifnull(F.sum("row_count").over(prior_runs_window))
    ).withColumns(
        {
            "held_before": F.col("written_before") - F.zeroifnull(deleted_before),
            "survives": F.count_if("clears").over(
                date_window.rowsBetween(1, Window.unboundedFollowing)
            )
            == 0,
        }
    )
    run_totals_df = history_df.groupBy(*run_cols).agg(
        F.sum("row_count").alias("batch_rows"),
        F.expr("sum(if(clears, held_before, 0)) AS deleted_rows"),
        F.expr("sum(if(clears, row_count, 0)) AS on_date_rows"),
        F.expr("sum(if(day != run_date, row_count, 0)) AS off_date_rows"),
        F.expr("sum(if(day IS NULL, row_count, 0)) AS null_date_rows"),
        F.expr("sum(if(survives, row_count, 0)) AS surviving_rows"),
    )
    table_row_count = F.sum(F.col("batch_rows") - F.col("deleted_rows")).over(
        Window.orderBy("run_order")
    )
    return run_totals_df.select(
        "run_id",
        "run_date",
        "deleted_rows",
        "on_date_rows",
        "off_date_rows",
        "null_date_rows",
        table_row_count.alias("table_rows_after"),
        "surviving_rows",
    ).filter("run_id IS NOT NULL")
