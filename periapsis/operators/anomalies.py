"""Statistical checks: daily anomalies, measurement outliers and robust baselines."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.operators import percentiles
from periapsis.operators.keyed import lookup
from periapsis.records import APPROACH_KEY, DATE_COLUMN
from periapsis.sources.scratch import ScratchDirectory

MONITORED_COLUMNS = ["relative_velocity_kmh", "miss_distance_km"]
SERIES_KEY = ("orbiting_body", "measurement")


def daily_anomalies(
    df: DataFrame, window_days: int = 28, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Compare each date's row count, mean speed and mean distance with a baseline of the preceding `window_days`."""
    daily_df = (
        df.filter(F.col(DATE_COLUMN).isNotNull())
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").cast("double").alias("row_count"),
            F.avg("relative_velocity_kmh").alias("avg_velocity_kmh"),
            F.avg("miss_distance_km").alias("avg_miss_distance_km"),
        )
    )
    # Each metric's window partition has only one row per calendar date.
    trailing_window = (
        Window.partitionBy("metric")
        .orderBy(F.unix_date(DATE_COLUMN))
        .rangeBetween(-window_days, -1)
    )
    value = F.col("metric_value")
    stddev = F.col("baseline_stddev")
    baseline_days = F.count(value).over(trailing_window)
    is_anomaly = (stddev > 0) & (
        F.abs(value - F.col("baseline_mean")) > sigmas * stddev
    )
    return (
        daily_df.unpivot(DATE_COLUMN, None, "metric", "metric_value")
        .filter(value.isNotNull())
        .withColumns(
            {
                "baseline_days": baseline_days,
                "baseline_mean": F.when(
                    baseline_days >= min_days, F.avg(value).over(trailing_window)
                ),
                "baseline_stddev": F.when(
                    baseline_days >= min_days,
                    F.stddev_samp(value).over(trailing_window),
                ),
            }
        )
        .withColumn("is_anomaly", is_anomaly.eqNullSafe(True))
    )


def measurement_outliers(df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return speeds and distances more than `iqr_multiplier` IQRs outside the quartiles for their orbiting body."""
    values_df = df.unpivot(
        [*APPROACH_KEY, "orbiting_body"], MONITORED_COLUMNS, "measurement", "value"
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences_df = percentiles.describe(
        values_df, SERIES_KEY, {"q1": 0.25, "q3": 0.75}
    ).select(
        *SERIES_KEY,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )
    # Materialize the fences so Spark knows their size and can broadcast them instead of shuffling the values.
    return (
        lookup(
            values_df,
            ScratchDirectory(df.sparkSession).keep(fences_df),
            SERIES_KEY,
            "inner",
        )
        .filter("value < lower_fence OR value > upper_fence")
        .withColumnRenamed("value", "measured_value")
    )


def sigma_clipped_baselines(
    df: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each body's positive speeds and distances.

    The retained values of a series always form one interval, so an iteration tracks two bounds per
    series instead of a list of values, and shuffles only the moments of the values within them.
    """
    scratch = ScratchDirectory(df.sparkSession)
    values_df = df.unpivot(
        "orbiting_body", MONITORED_COLUMNS, "measurement", "value"
    ).filter("value > 0")
    remaining_df = values_df.selectExpr("*", "cast(NULL AS bigint) AS value_count")
    finished_dfs = []
    for iteration in range(max_iterations + 1):
        state_df = scratch.keep(
            _compute_moments(remaining_df, sigmas).withColumn(
                "rounds", F.lit(iteration)
            )
        )
        needs_clipping = F.expr(
            f"rounds < {max_iterations} AND least < greatest AND (least < low OR greatest > high)"
        )
        finished_dfs.append(state_df.filter(~needs_clipping))
        pending_df = state_df.filter(needs_clipping).select(
            *SERIES_KEY, "value_count", "low", "high"
        )
        if pending_df.isEmpty():
            break
        remaining_df = lookup(values_df, pending_df, SERIES_KEY, "inner").filter(
            "value BETWEEN low AND high"
        )
    return reduce(DataFrame.union, finished_dfs).select(
        *SERIES_KEY,
        "value_count",
        "kept_count",
        "rounds",
        "clipped_mean",
        "clipped_stddev",
    )


def _compute_moments(remaining_df: DataFrame, sigmas: float) -> DataFrame:
    """Compute the moments of each series' remaining values and the clipping bounds for the next iteration."""
    mean = F.col("clipped_mean")
    # Widen the margin slightly so floating-point error never clips a value exactly on the bound.
    margin = sigmas * (1 + 1e-12) * F.col("clipped_stddev")
    return (
        remaining_df.groupBy(*SERIES_KEY)
        .agg(
            F.expr("coalesce(max(value_count), count(*)) AS value_count"),
            F.count("*").alias("kept_count"),
            F.avg("value").alias("clipped_mean"),
            F.expr(
                "if(min(value) = max(value), 0D, stddev_pop(value)) AS clipped_stddev"
            ),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumns(
            {
                "low": F.greatest("least", mean - margin),
                "high": F.least("greatest", mean + margin),
            }
        )
    )
