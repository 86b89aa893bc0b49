"""The daily summary for dashboards, and views derived from daily metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.aggregates import object_sketch
from periapsis.functions.dates import build_calendar, date_range
from periapsis.operators.keyed import lookup
from periapsis.records import DATE_COLUMN

TREND_DAYS = 7


def daily_summary(rows: DataFrame, exact: bool = False) -> DataFrame:
    """Compute unrounded volume, hazard, watchlist, distance, diameter, velocity and orbiting-body metrics per date.

    The distinct object count is approximate unless `exact` is set. The estimate shuffles one row per task
    and date and supports streaming; the exact count shuffles every (date, object) pair.
    """
    is_hazardous = F.col("is_potentially_hazardous")
    is_sentry = F.col("is_sentry_object")
    body = F.col("orbiting_body")
    km_col = "miss_distance_km"
    lunar_col = "miss_distance_lunar"
    velocity_col = "relative_velocity_kmh"
    min_diameter_col = "estimated_diameter_min_meters"
    max_diameter_col = "estimated_diameter_max_meters"
    metrics = {
        "total_observations": F.count("*"),
        "unique_neos": F.hll_sketch_estimate(object_sketch()),
        "hazardous_count": F.count_if(is_hazardous),
        "non_hazardous_count": F.count_if(~is_hazardous),
        "sentry_count": F.count_if(is_sentry),
        "non_sentry_count": F.count_if(~is_sentry),
        "closest_approach_km": F.min(km_col),
        "farthest_approach_km": F.max(km_col),
        "avg_miss_distance_km": F.avg(km_col),
        "total_miss_distance_km": F.sum(km_col),
        "closest_approach_lunar": F.min(lunar_col),
        "farthest_approach_lunar": F.max(lunar_col),
        "avg_miss_distance_lunar": F.avg(lunar_col),
        "smallest_neo_min_m": F.min(min_diameter_col),
        "largest_neo_max_m": F.max(max_diameter_col),
        "avg_diameter_m": F.avg(max_diameter_col),
        "avg_diameter_min_m": F.avg(min_diameter_col),
        "slowest_velocity_kmh": F.min(velocity_col),
        "fastest_velocity_kmh": F.max(velocity_col),
        "avg_velocity_kmh": F.avg(velocity_col),
        "orbiting_earth_count": F.count_if(body == "Earth"),
        "orbiting_mars_count": F.count_if(body == "Mars"),
    }
    summary_df = rows.groupBy(DATE_COLUMN).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    if not exact:
        return summary_df
    # Aggregate separately to avoid shuffling all the other metrics with every (date, object) pair.
    object_counts_df = rows.groupBy(DATE_COLUMN).agg(
        F.count_distinct("neo_id").alias("unique_neos")
    )
    return lookup(
        summary_df.drop("unique_neos"), object_counts_df, [DATE_COLUMN]
    ).select(DATE_COLUMN, *metrics)


def explode_trailing_windows(daily_df: DataFrame, days: int) -> DataFrame:
    """Explode each daily row across the `days` dates whose trailing window includes it, adding its `age` in days."""
    return daily_df.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    ).withColumn(DATE_COLUMN, F.date_add(DATE_COLUMN, "age"))


def compute_trend(summary_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return daily and trailing seven-day metrics for every date from `start_date` to `end_date`, inclusive."""
    rolling_df = (
        explode_trailing_windows(summary_df, TREND_DAYS)
        .groupBy(DATE_COLUMN)
        .agg(
            F.expr(
                "sum(total_observations) FILTER (WHERE age = 0) AS total_observations"
            ),
            F.expr("sum(hazardous_count) FILTER (WHERE age = 0) AS hazardous_count"),
            F.expr(
                "min(closest_approach_km) FILTER (WHERE age = 0) AS closest_approach_km"
            ),
            F.sum("total_observations").alias("observations_7d"),
            F.try_divide(F.sum("hazardous_count"), F.sum("total_observations")).alias(
                "hazardous_share_7d"
            ),
            F.min("closest_approach_km").alias("closest_7d_km"),
        )
    )
    calendar_df = build_calendar(
        summary_df.sparkSession, date_range(start_date, end_date), DATE_COLUMN
    )
    return calendar_df.join(rolling_df, DATE_COLUMN, "left").fillna(
        0, ["total_observations", "hazardous_count", "observations_7d"]
    )


def with_month_start(rows: DataFrame) -> DataFrame:
    """Drop rows with a null date and add `month_start`, the first day of each row's month."""
    return rows.filter(F.col(DATE_COLUMN).isNotNull()).withColumn(
        "month_start", F.trunc(DATE_COLUMN, "month")
    )


def monthly_rollup(rows: DataFrame) -> DataFrame:
    """Aggregate metrics by calendar month. Averages use daily sums and counts, so all rows are weighted equally."""
    avg_cols = {
        "avg_miss_distance_km": "miss_distance_km",
        "avg_diameter_m": "estimated_diameter_max_meters",
        "avg_velocity_kmh": "relative_velocity_kmh",
    }
    dated_df = with_month_start(rows)
    daily_df = dated_df.groupBy("month_start", DATE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_potentially_hazardous").alias("hazardous"),
        F.count_if("is_sentry_object").alias("sentry"),
        F.min("miss_distance_km").alias("closest"),
        F.max("estimated_diameter_max_meters").alias("largest"),
        *(
            F.expr(f"struct(sum({column}) AS total, count({column}) AS n) AS {name}")
            for name, column in avg_cols.items()
        ),
    )
    monthly_df = daily_df.groupBy("month_start").agg(
        F.count("*").alias("days_with_data"),
        F.sum("row_count").alias("total_observations"),
        F.sum("hazardous").alias("hazardous_count"),
        F.sum("sentry").alias("sentry_count"),
        F.min("closest").alias("closest_approach_km"),
        F.max("largest").alias("largest_neo_max_m"),
        *(
            F.expr(f"try_divide(sum({name}.total), sum({name}.n)) AS {name}")
            for name in avg_cols
        ),
        F.expr(f"min(struct(-row_count, {DATE_COLUMN})).{DATE_COLUMN} AS busiest_date"),
    )
    object_counts_df = dated_df.groupBy("month_start").agg(
        F.count_distinct("neo_id").alias("unique_neos")
    )
    leading_cols = ["month_start", "days_with_data", "total_observations"]
    remaining_cols = [name for name in monthly_df.columns if name not in leading_cols]
    return monthly_df.join(object_counts_df, "month_start").select(
        *leading_cols, "unique_neos", *remaining_cols
    )
