"""Distributions of approaches by hazard flag, orbiting body, size and speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periapsis.operators import percentiles
from periapsis.operators.keyed import lookup
from periapsis.operators.summary import with_month_start
from periapsis.records import CLUSTER_COLUMNS, DATE_COLUMN

# Inclusive lower bound of each size class, applied to the maximum estimated diameter in metres.
SIZE_CLASSES = {"very_large": 1000, "large": 140, "medium": 25}


def hazard_breakdown(df: DataFrame) -> DataFrame:
    """Aggregate metrics over a cube of the three clustering columns, including subtotals and the grand total.

    A cube expands its input eightfold, so it runs on pre-aggregated sums and distinct ids instead of raw rows.
    """
    grouping_flags = dict(
        zip(("all_hazard", "all_sentry", "all_bodies"), CLUSTER_COLUMNS)
    )
    sums_df = df.groupBy(*CLUSTER_COLUMNS).agg(
        F.count("*").alias("approaches"),
        F.min("miss_distance_km").alias("closest"),
        F.sum("estimated_diameter_max_meters").alias("diameter_sum"),
        F.count("estimated_diameter_max_meters").alias("diameters"),
        F.sum("relative_velocity_kmh").alias("velocity_sum"),
        F.count("relative_velocity_kmh").alias("velocities"),
    )

    def build_cube(source_df: DataFrame, **metrics: Column) -> DataFrame:
        columns = {
            flag: F.grouping(column) == 1 for flag, column in grouping_flags.items()
        } | metrics
        return source_df.cube(*CLUSTER_COLUMNS).agg(
            *(value.alias(name) for name, value in columns.items())
        )

    measures = {
        "closest_approach_km": F.min("closest"),
        "avg_diameter_m": F.try_divide(F.sum("diameter_sum"), F.sum("diameters")),
        "avg_velocity_kmh": F.try_divide(F.sum("velocity_sum"), F.sum("velocities")),
    }
    totals_df = build_cube(sums_df, row_count=F.sum("approaches"), **measures)
    neo_counts_df = build_cube(
        df.select(*CLUSTER_COLUMNS, "neo_id").distinct(),
        unique_neos=F.count_distinct("neo_id"),
    )
    join_keys = [*CLUSTER_COLUMNS, *grouping_flags]
    return lookup(totals_df, neo_counts_df, join_keys).select(
        *join_keys, "row_count", "unique_neos", *measures
    )


def cluster_sizes(df: DataFrame) -> DataFrame:
    """Return row counts, object counts and ingestion time ranges by date and clustering columns."""
    return df.groupBy(DATE_COLUMN, *CLUSTER_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("neo_id").alias("unique_neos"),
        F.min("ingestion_timestamp").alias("first_ingested_at"),
        F.max("ingestion_timestamp").alias("last_ingested_at"),
    )


def size_distribution(df: DataFrame) -> DataFrame:
    """Count approaches by month and size class. Null or non-positive diameters are classed as 'unknown'."""
    diameter = "estimated_diameter_max_meters"
    when_clauses = " ".join(
        f"WHEN {diameter} >= {threshold} THEN '{name}'"
        for name, threshold in SIZE_CLASSES.items()
    )
    size_class = F.expr(
        f"CASE {when_clauses} WHEN {diameter} > 0 THEN 'small' ELSE 'unknown' END"
    )
    return _with_month_share(
        with_month_start(df)
        .groupBy("month_start", size_class.alias("size_class"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("neo_id").alias("unique_neos"),
            F.count_if("is_potentially_hazardous").alias("hazardous_count"),
        )
    )


def body_distribution(df: DataFrame) -> DataFrame:
    """Count approaches and spelling variants by month and orbiting body, normalizing case and padding."""
    per_spelling_df = (
        with_month_start(df)
        .groupBy("month_start", "orbiting_body")
        .agg(
            F.count("*").alias("approaches"),
            F.count_if("is_potentially_hazardous").alias("hazardous"),
        )
    )
    normalized_body = F.expr(
        "coalesce(nullif(lower(trim(orbiting_body)), ''), 'unknown')"
    )
    return _with_month_share(
        per_spelling_df.withColumn("body", normalized_body)
        .groupBy("month_start", "body")
        .agg(
            F.sum("approaches").alias("row_count"),
            F.sum("hazardous").alias("hazardous_count"),
            F.count("orbiting_body").alias("spellings"),
        )
    )


def velocity_profile(df: DataFrame) -> DataFrame:
    """Compute the range, mean and exact percentiles of positive speeds by orbiting body and hazard flag."""
    group_keys = ("orbiting_body", "is_potentially_hazardous")
    speeds_df = df.filter("relative_velocity_kmh > 0").selectExpr(
        *group_keys, "relative_velocity_kmh AS value"
    )
    quantiles = {"p05_kmh": 0.05, "median_kmh": 0.5, "p95_kmh": 0.95}
    return percentiles.describe(speeds_df, group_keys, quantiles).selectExpr(
        *group_keys,
        "value_count AS row_count",
        "least AS slowest_kmh",
        *quantiles,
        "greatest AS fastest_kmh",
        "mean AS mean_kmh",
    )


def _with_month_share(counts_df: DataFrame) -> DataFrame:
    month_total = F.sum("row_count").over(Window.partitionBy("month_start"))
    return counts_df.withColumn("month_share", F.col("row_count") / month_total)
