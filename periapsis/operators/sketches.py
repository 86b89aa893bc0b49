"""Approximate reports. Each task aggregates its rows into fixed-size sketches, and only the sketches are shuffled."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periapsis.functions.aggregates import positive_or_null, object_sketch
from periapsis.operators.summary import explode_trailing_windows
from periapsis.records import DATE_COLUMN

ROLLING_DAYS = (7, 30)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_MEASUREMENTS = (
    "miss_distance_km",
    "relative_velocity_kmh",
    "estimated_diameter_max_meters",
)
# Number of intermediate groups that merge the scan's frequent-items sketches before the final merge.
MERGE_GROUPS = 256


def daily_sketches(rows: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of objects per date. Unlike distinct counts, sketches can be merged."""
    return rows.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("row_count"),
        object_sketch().alias("objects"),
        object_sketch("is_potentially_hazardous").alias("hazardous_objects"),
    )


def period_rollup(sketches_df: DataFrame) -> DataFrame:
    """Roll up `daily_sketches` into weekly, monthly and all-time row counts and approximate distinct object counts."""
    periods_sql = f"stack(3, 'week', trunc({DATE_COLUMN}, 'week'), 'month', trunc({DATE_COLUMN}, 'month'), 'all', NULL)"
    return (
        sketches_df.filter(F.col(DATE_COLUMN).isNotNull())
        .selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_distinct_count("objects").alias("unique_neos"),
            _estimate_distinct_count("hazardous_objects").alias("hazardous_neos"),
        )
    )


def rolling_objects(sketches_df: DataFrame) -> DataFrame:
    """Compute rolling row counts and approximate distinct object counts for each date in `daily_sketches`."""

    def null_outside_window(days: int, column: str) -> Column:
        return F.when(F.col("age") < days, F.col(column))

    return (
        explode_trailing_windows(
            sketches_df.filter(F.col(DATE_COLUMN).isNotNull()), max(ROLLING_DAYS)
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.min("age").alias("age"),
            *(
                F.sum(null_outside_window(days, "row_count")).alias(f"rows_{days}d")
                for days in ROLLING_DAYS
            ),
            *(
                _estimate_distinct_count(null_outside_window(days, "objects")).alias(
                    f"unique_neos_{days}d"
                )
                for days in ROLLING_DAYS
            ),
        )
        .filter("age = 0")
        .drop("age")
    )


def daily_quantiles(rows: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of positive distances, velocities and diameters per date."""
    stat_exprs = (
        F.struct(
            F.lit(name).alias("measurement"),
            F.count(positive_or_null(name)).alias("value_count"),
            F.percentile_approx(
                positive_or_null(name), list(QUANTILES.values()), ceil(1 / rank_error)
            ).alias("found"),
        )
        for name in QUANTILE_MEASUREMENTS
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        rows.groupBy(DATE_COLUMN)
        .agg(F.array(*stat_exprs).alias("described"))
        .selectExpr(DATE_COLUMN, "inline(described)")
        .filter("value_count > 0")
        .selectExpr(DATE_COLUMN, "measurement", "value_count", *quantile_exprs)
    )


def frequent_objects(rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all objects with at least `min_share` of the rows that have an ID, and none below half that share.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count. The sketch is
    sized to keep the error within 25% of `min_share`, and the threshold is set at 75% of `min_share`.
    """
    threshold = 0.75 * min_share
    num_counters = ceil(3.5 / (min_share / 4))
    partial_sketches_df = (
        rows.filter("neo_id IS NOT NULL")
        .selectExpr("neo_id", f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merger")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(neo_id, {num_counters}) AS sketch"),
            F.count("*").alias("row_count"),
        )
    )
    # Spark can't combine zero sketches. Group by a constant so that empty input produces no group to combine.
    return (
        partial_sketches_df.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("row_count").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (neo_id, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))
