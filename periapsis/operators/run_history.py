"""Reconstruct the quality check results after each daily run without replaying the runs sequentially.

A row is inserted by its run and deleted when a later run overwrites its date. A duplicate violation
starts with the second row for an (object, date) key and ends with that same delete. Each count is
therefore a sum of deltas per run date, and only dates affected by the runs have deltas.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.functions.dates import is_in_dates
from periapsis.operators import quality
from periapsis.records import DATE_COLUMN

COUNT_COLUMNS = (
    "required_violations",
    "negative_violations",
    "diameter_violations",
    "duplicate_violations",
    "table_rows",
)


def changes_by_run(
    existing_df: DataFrame, batches_df: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Compute the delta for each of `COUNT_COLUMNS` by `run_date` and observation date.

    `existing_df` holds the table's rows for the affected dates before the first run; these are reported under
    a null run date. Rows in `batches_df` carry their `run_date`, and `run_dates` lists all of those dates.
    """
    grouped = existing_df.unionByName(batches_df, allowMissingColumns=True).groupBy(
        "neo_id", DATE_COLUMN, "run_date"
    )
    inserts_df = grouped.agg(
        F.count("*").alias("row_count"), *quality.row_check_counts()
    )
    inserts_df = inserts_df.withColumn(
        "leaves",
        is_in_dates(DATE_COLUMN, run_dates)
        & F.expr(f"(run_date >= {DATE_COLUMN}) IS NOT TRUE"),
    )
    # Each window partition has at most one row per run, regardless of how many duplicates the object has.
    running_count = F.sum("row_count").over(
        Window.partitionBy("neo_id", DATE_COLUMN, "leaves").orderBy("run_date")
    )
    inserts_df = inserts_df.withColumn(
        "duplicates",
        ((running_count > 1) & (running_count - F.col("row_count") < 2)).cast("long"),
    )
    metric_cols = (
        "required_rows",
        "negative_rows",
        "diameter_rows",
        "duplicates",
        "row_count",
    )
    deltas_df = inserts_df.selectExpr(
        DATE_COLUMN,
        *metric_cols,
        f"stack(2, run_date, 1, {DATE_COLUMN}, -int(leaves)) AS (run_date, sign)",
    )
    sum_exprs = (
        F.sum(F.col(column) * F.col("sign")).alias(name)
        for column, name in zip(metric_cols, COUNT_COLUMNS)
    )
    return (
        deltas_df.filter("sign != 0").groupBy("run_date", DATE_COLUMN).agg(*sum_exprs)
    )


def totals_by_run(changes_df: DataFrame) -> DataFrame:
    """Sum the `COUNT_COLUMNS` deltas per `execution_date`, and count that date's rows immediately after its run."""
    changes_to_date_df = changes_df.filter(f"(run_date > {DATE_COLUMN}) IS NOT TRUE")
    combined_df = changes_df.selectExpr(
        "run_date AS execution_date", *COUNT_COLUMNS
    ).unionByName(
        changes_to_date_df.selectExpr(
            f"{DATE_COLUMN} AS execution_date", "table_rows AS records_loaded"
        ),
        allowMissingColumns=True,
    )
    sum_exprs = (F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "records_loaded"))
    return combined_df.groupBy("execution_date").agg(*sum_exprs)


def run_reports(
    outcomes_df: DataFrame,
    totals_df: DataFrame,
    final_counts: dict[str, int],
    date_counts_df: DataFrame,
) -> DataFrame:
    """Derive check results after each run in `outcomes_df` by subtracting later runs' deltas from `final_counts`.

    `final_counts` holds the final value of each of `COUNT_COLUMNS`, and `date_counts_df` holds
    `final_date_rows` for each `execution_date`. All three DataFrames have one row per date.
    """
    later_runs_window = Window.orderBy("execution_date").rowsBetween(
        1, Window.unboundedFollowing
    )
    runs_df = outcomes_df.select("execution_date", "status").join(
        totals_df, "execution_date", "left"
    )
    runs_df = runs_df.join(date_counts_df, "execution_date", "left").fillna(0)
    runs_df = runs_df.withColumns(
        {
            name: final_counts[name] - F.zeroifnull(F.sum(name).over(later_runs_window))
            for name in COUNT_COLUMNS
        }
    )
    violation_cols = (*COUNT_COLUMNS[:-1], "load_violations")
    runs_df = runs_df.withColumn(
        "load_violations", F.expr("bigint(records_loaded = 0)")
    )
    runs_df = runs_df.withColumn("passed", F.greatest(*violation_cols) == 0)
    result_cols = (*violation_cols, "passed", "table_rows", "records_loaded")
    null_if_failed_exprs = (
        f"if(status IN ('loaded', 'empty'), {name}, NULL) AS {name}"
        for name in result_cols
    )
    return runs_df.selectExpr(
        "execution_date", "status", *null_if_failed_exprs, "final_date_rows"
    )
