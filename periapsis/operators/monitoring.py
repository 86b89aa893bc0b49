"""Monitoring reports on load status, data volume and ingestion lag."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import (
    build_calendar,
    date_sql,
    collect_distinct_dates,
    is_in_dates,
    utc_date,
)
from periapsis.records import DATE_COLUMN


def verify_loads(df: DataFrame, execution_dates: DataFrame) -> DataFrame:
    """Summarize the loaded rows for each `execution_date`. A date without rows gets 0 records, 0 objects and nulls."""
    filtered_df = df.filter(
        is_in_dates(
            DATE_COLUMN, collect_distinct_dates(execution_dates, "execution_date")
        )
    )
    metrics_df = filtered_df.groupBy(F.col(DATE_COLUMN).alias("execution_date")).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("neo_id").alias("unique_neos"),
        F.min("miss_distance_km").alias("closest_approach_km"),
        F.count_if("is_potentially_hazardous").alias("hazardous_count"),
    )
    closest = F.col("closest_approach_km")
    return (
        execution_dates.join(metrics_df, "execution_date", "left")
        .fillna(0, ["record_count", "unique_neos"])
        .withColumn(
            "closest_approach_text",
            F.when(closest.isNotNull(), F.format_string("%.2f km", closest)),
        )
    )


def load_reports(
    parsed_df: DataFrame, run_dates: Collection[date], strict: bool = True
) -> DataFrame:
    """Report the load status for each of `run_dates`, based on its parsed documents.

    The status is 'missing' with no documents, 'failed' for malformed input if `strict`, 'empty' with
    no rows, and 'loaded' otherwise. Loaded runs also include metrics for the rows dated on the run date.
    """
    runs_df = (
        parsed_df.withColumn("is_own", F.expr(f"{DATE_COLUMN} = run_date"))
        .groupBy(F.col("run_date").alias("execution_date"))
        .agg(
            F.count("reason").alias("rejects"),
            F.count("approach_no").alias("batch_rows"),
            F.count_if("is_own").alias("records_loaded"),
            F.expr("count(DISTINCT if(is_own, neo_id, NULL)) AS unique_neos"),
            F.expr(
                "sum(if(is_potentially_hazardous, 1, 0)) FILTER (WHERE is_own) AS hazardous_count"
            ),
            F.expr(
                "min(miss_distance_km) FILTER (WHERE is_own) AS closest_approach_km"
            ),
        )
    )
    status = (
        F.when(F.col("batch_rows").isNull(), "missing")
        .when((F.col("rejects") > 0) & strict, "failed")
        .when(F.col("batch_rows") == 0, "empty")
        .otherwise("loaded")
    )
    metrics = (
        "batch_rows",
        "records_loaded",
        "unique_neos",
        "hazardous_count",
        "closest_approach_km",
    )
    return (
        build_calendar(parsed_df.sparkSession, run_dates, "execution_date")
        .join(runs_df, "execution_date", "left")
        .withColumn("status", status)
        .selectExpr(
            "execution_date",
            "status",
            *(f"if(status = 'loaded', {name}, NULL) AS {name}" for name in metrics),
        )
    )


def daily_volumes(
    df: DataFrame, as_of: date | None = None, lookback_days: int = 7
) -> DataFrame:
    """Count records, objects and hazardous rows per date, newest first.

    Includes all dates from `lookback_days` before `as_of` (default: today in UTC) onwards.
    """
    as_of = as_of or datetime.now(UTC).date()
    return (
        df.filter(f"{DATE_COLUMN} >= {date_sql(as_of - timedelta(days=lookback_days))}")
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("neo_id").alias("unique_neos"),
            F.count_if("is_potentially_hazardous").alias("hazardous_count"),
        )
        .orderBy(F.desc(DATE_COLUMN))
    )


def hazardous_on(df: DataFrame, day: date) -> DataFrame:
    """Return the potentially hazardous approaches on `day`. Both filters are pushed down to the scan."""
    return df.filter(f"{DATE_COLUMN} = {date_sql(day)} AND is_potentially_hazardous")


def ingestion_lag(df: DataFrame) -> DataFrame:
    """Count rows per approach date that were ingested early, on time (same or next day) or late."""
    per_load_day_df = (
        df.filter(F.col(DATE_COLUMN).isNotNull())
        .groupBy(
            DATE_COLUMN,
            F.datediff(utc_date("ingestion_timestamp"), DATE_COLUMN).alias("lag"),
        )
        .agg(
            F.count("*").alias("loaded"),
            F.max("ingestion_timestamp").alias("last_load"),
        )
    )
    return per_load_day_df.groupBy(DATE_COLUMN).agg(
        F.sum("loaded").alias("row_count"),
        F.expr("sum(if(lag < 0, loaded, 0)) AS early_rows"),
        F.expr("sum(if(lag BETWEEN 0 AND 1, loaded, 0)) AS on_time_rows"),
        F.expr("sum(if(lag > 1, loaded, 0)) AS late_rows"),
        F.max("lag").alias("max_lag_days"),
        F.count("*").alias("load_days"),
        F.max("last_load").alias("last_ingested_at"),
    )
