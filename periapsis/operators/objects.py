"""Object-level reports, as opposed to per-approach reports.

The data can be heavily skewed towards a single object, so rows are pre-aggregated by object and date.
A window partitioned by object then contains at most one row per calendar date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periapsis.functions.aggregates import any_true, positive_or_null
from periapsis.records import DATE_COLUMN, HAS_OBJECT_AND_DATE

HAZARDOUS = "is_potentially_hazardous"


def closest_per_day(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` closest objects per date. Each task keeps only its local top N before the shuffle."""
    daily_df = _aggregate_by_object_and_date(
        df.filter("miss_distance_km > 0"),
        F.min("miss_distance_km").alias("miss_distance_km"),
        any_true(HAZARDOUS).alias("hazardous"),
    )
    position = F.row_number().over(
        Window.partitionBy(DATE_COLUMN).orderBy("miss_distance_km", "neo_id")
    )
    ranked_df = daily_df.select(
        DATE_COLUMN,
        position.alias("position"),
        "neo_id",
        "miss_distance_km",
        "hazardous",
    )
    return ranked_df.filter(F.col("position") <= top_n)


def sentry_watchlist(df: DataFrame) -> DataFrame:
    """Return every object that has appeared on the Sentry impact watchlist, and whether it is still listed."""
    is_listed = F.col("is_sentry_object")
    listed_date = F.when(is_listed, F.col(DATE_COLUMN))
    unlisted_date = F.when(~is_listed, F.col(DATE_COLUMN))
    return (
        df.filter(HAS_OBJECT_AND_DATE)
        .groupBy("neo_id")
        .agg(
            F.min(listed_date).alias("first_listed_date"),
            F.max(listed_date).alias("last_listed_date"),
            F.count_distinct(listed_date).alias("listed_days"),
            F.coalesce(F.max(unlisted_date) <= F.max(listed_date), F.lit(True)).alias(
                "still_listed"
            ),
            F.min(positive_or_null("miss_distance_km")).alias("closest_approach_km"),
            F.max(positive_or_null("estimated_diameter_max_meters")).alias(
                "largest_diameter_m"
            ),
            any_true(HAZARDOUS).alias("ever_hazardous"),
        )
        .filter("listed_days > 0")
    )


def catalog(df: DataFrame) -> DataFrame:
    """Return one row per object with its latest attributes and a summary of its approach history."""
    attribute_cols = (
        "name",
        "absolute_magnitude_h",
        "estimated_diameter_max_meters",
        HAZARDOUS,
    )
    newest_first = f"{DATE_COLUMN} IS NULL, -unix_date({DATE_COLUMN}), -unix_micros(ingestion_timestamp)"
    valid_df = df.filter("neo_id IS NOT NULL")
    # Aggregate separately: selecting the latest row needs a sort, which the distinct count would repeat at each stage.
    latest_df = valid_df.groupBy("neo_id").agg(
        F.expr(f"min(struct({newest_first}, {', '.join(attribute_cols)})) AS latest")
    )
    history_df = valid_df.groupBy("neo_id").agg(
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
        F.count_distinct(F.struct(DATE_COLUMN, "epoch_close_approach")).alias(
            "approaches"
        ),
        F.min(positive_or_null("miss_distance_km")).alias("closest_approach_km"),
    )
    return latest_df.select(
        "neo_id", *(f"latest.{name}" for name in attribute_cols)
    ).join(history_df, "neo_id")


def hazard_periods(df: DataFrame) -> DataFrame:
    """Return each object's periods of unchanged hazard status. Gaps between observation dates do not end a period."""
    daily_df = _aggregate_by_object_and_date(
        df.filter(F.col(HAZARDOUS).isNotNull()), F.bool_or(HAZARDOUS).alias("hazardous")
    )
    object_window = Window.partitionBy("neo_id").orderBy(DATE_COLUMN)
    periods_df = (
        daily_df.withColumn(
            "opens",
            ~F.col("hazardous").eqNullSafe(F.lag("hazardous").over(object_window)),
        )
        .withColumn("period_no", F.count_if("opens").over(object_window).cast("int"))
        .groupBy("neo_id", "period_no", "hazardous")
        .agg(
            F.min(DATE_COLUMN).alias("valid_from"),
            F.max(DATE_COLUMN).alias("last_seen"),
            F.count("*").alias("days_observed"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("neo_id").orderBy("period_no")
    )
    return periods_df.select(
        "neo_id",
        "period_no",
        "hazardous",
        "valid_from",
        "last_seen",
        valid_to.alias("valid_to"),
        "days_observed",
    )


def new_per_day(df: DataFrame) -> DataFrame:
    """Count new, returning and cumulative distinct objects per date."""
    observations_df = _aggregate_by_object_and_date(
        df, any_true(HAZARDOUS).alias("hazardous")
    ).withColumn(
        "is_new",
        F.col(DATE_COLUMN) == F.min(DATE_COLUMN).over(Window.partitionBy("neo_id")),
    )
    daily_df = observations_df.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("unique_neos"),
        F.count_if("is_new").alias("new_neos"),
        F.expr("count_if(NOT is_new) AS returning_neos"),
        F.expr("count_if(is_new AND hazardous) AS new_hazardous_neos"),
    )
    # The unpartitioned window is safe because there is only one row per calendar date.
    return daily_df.withColumn(
        "known_neos", F.sum("new_neos").over(Window.orderBy(DATE_COLUMN))
    )


def _aggregate_by_object_and_date(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return df.filter(HAS_OBJECT_AND_DATE).groupBy("neo_id", DATE_COLUMN).agg(*agg_exprs)
