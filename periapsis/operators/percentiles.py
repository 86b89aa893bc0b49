"""Exact percentiles for arbitrarily large groups.

Spark's `percentile` collects all distinct values of a group in one task. This module instead finds
each target rank by iterative histogram refinement: each pass buckets the range containing the rank,
and the bucket containing the rank becomes the next range. These passes shuffle only counts. Values
are shuffled once, when the ranges are small enough to sort in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.operators.keyed import lookup
from periapsis.sources.scratch import ScratchDirectory

MAX_VALUES_TO_SORT = 50_000
BUCKETS = 8192


def describe(
    values_df: DataFrame,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
    sortable_values: int = MAX_VALUES_TO_SORT,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Compute `value_count`, `least`, `greatest`, `mean` and percentiles of `value` per group, ignoring nulls.

    `fractions` maps output column names to fractions p. Each percentile is the value at position
    p * (n - 1) in ascending order, with linear interpolation.
    """
    scratch = ScratchDirectory(values_df.sparkSession)
    values_df = values_df.select(*group_cols, "value").filter("value IS NOT NULL")
    stats_df = scratch.keep(
        values_df.groupBy(*group_cols).agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.avg("value").alias("mean"),
        )
    )
    positions = {
        name: f"{fraction!r}D * (value_count - 1)"
        for name, fraction in fractions.items()
    }
    ranks_sql = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    # Each search covers the `size` values in [`low`, `high`]; `skip` is the target rank's offset in that range.
    searches_df = stats_df.selectExpr(
        "*", f"explode(array_distinct(array({ranks_sql}))) AS rank"
    ).selectExpr(
        "*", "rank AS skip", "least AS low", "greatest AS high", "value_count AS size"
    )
    # Halve the operands to avoid overflow. The maximum gets its own bucket, so every pass narrows the range.
    equal_width_bucket = f"if(value = high, -1, floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {buckets}))"
    while not searches_df.filter(f"size > {sortable_values} AND low < high").isEmpty():
        searches_df = scratch.keep(
            _narrow_search_ranges(
                values_df, searches_df, group_cols, equal_width_bucket
            )
        )

    def build_percentile_sql(position: str) -> str:
        lower, upper = (
            f"max(low) FILTER (WHERE rank = {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return (
        _narrow_search_ranges(values_df, searches_df, group_cols, bucket="value")
        .groupBy(*stats_df.columns)
        .agg(
            *(
                F.expr(build_percentile_sql(position)).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _narrow_search_ranges(
    values_df: DataFrame, searches_df: DataFrame, group_cols: Sequence[str], bucket: str
) -> DataFrame:
    """Narrow each search to the bucket containing its target rank. Ranges in a group are identical or disjoint."""
    ranges_df = searches_df.select(*group_cols, "low", "high").distinct()
    bucket_window = Window.partitionBy(*group_cols, "low").orderBy("bucket_low")
    histogram_df = (
        lookup(values_df, ranges_df, group_cols, "inner")
        .filter("value BETWEEN low AND high")
        .groupBy(*group_cols, "low", F.expr(bucket).alias("bucket"))
        .agg(
            F.count("*").alias("bucket_size"),
            F.min("value").alias("bucket_low"),
            F.max("value").alias("bucket_high"),
        )
        .withColumn(
            "before", F.sum("bucket_size").over(bucket_window) - F.col("bucket_size")
        )
    )
    update_exprs = {
        "skip": "skip - before",
        "low": "bucket_low",
        "high": "bucket_high",
        "size": "bucket_size",
    }
    return (
        lookup(histogram_df, searches_df, [*group_cols, "low"], "inner")
        .filter("skip >= before AND skip < before + bucket_size")
        .selectExpr(
            *(
                f"{update_exprs.get(name, name)} AS {name}"
                for name in searches_df.columns
            )
        )
    )
