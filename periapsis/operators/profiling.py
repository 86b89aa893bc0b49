"""Column-level profiling for flattened records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.feed_fields import APPROACH_FIELDS, ENTRY_FIELDS
from periapsis.records import RECORD_FIELDS, Field
from periapsis.session import overriding
from periapsis.sources.scratch import materialize

LOADER_DEFAULTS = {
    field.column: field.default
    for field in (*ENTRY_FIELDS, *APPROACH_FIELDS)
    if field.default
}
STATISTICS = {
    "min_value": "min",
    "max_value": "max",
    "mean_value": "avg",
    "stddev_value": "stddev_samp",
}
ROWS_PER_TASK = 100_000

# Each type maps to a value column (slot) in the unpivoted row and a lossless conversion that preserves distinctness.
_VALUE_SLOTS = ("text", "fraction", "whole")
_LOSSLESS_ENCODINGS = {
    "string": ("text", "{}"),
    "double": ("fraction", "{}"),
    "bigint": ("whole", "{}"),
    "boolean": ("whole", "bigint({})"),
    "date": ("whole", "bigint(unix_date({}))"),
    "timestamp": ("whole", "unix_micros({})"),
}


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, loader-default count and numeric statistics."""
    stats_df = df.selectExpr(
        f"array({', '.join(map(_column_stats_sql, RECORD_FIELDS))}) AS figures"
    )
    return (
        stats_df.selectExpr("inline(figures)")
        .join(_count_distinct_values(df), "column_name", "left")
        .selectExpr(
            "column_name",
            "row_count",
            "null_count",
            "coalesce(distinct_count, 0) AS distinct_count",
            "default_count",
            *STATISTICS,
        )
    )


def _column_stats_sql(field: Field) -> str:
    name = field.name
    default = LOADER_DEFAULTS.get(field.name)
    stat_exprs = {
        "column_name": f"'{name}'",
        "row_count": "count(*)",
        "null_count": f"count(*) - count({name})",
        "default_count": (
            f"count_if({name} = {default})" if default else "cast(NULL AS bigint)"
        ),
    }
    for stat_name, agg_fn in STATISTICS.items():
        stat_exprs[stat_name] = (
            f"{agg_fn}({name})" if field.type == "double" else "cast(NULL AS double)"
        )
    return f"struct({', '.join(f'{expr} AS {stat_name}' for stat_name, expr in stat_exprs.items())})"


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Count distinct values for all columns in one scan by unpivoting to (column index, value) rows.

    Seventeen distinct counts in one aggregation would expand every row 17 times at full width. Each task
    holds its distinct values in memory, so partitions on both sides of the shuffle are sized to about
    `ROWS_PER_TASK` input rows, regardless of the table's file sizes.
    """
    spark = df.sparkSession
    num_partitions = max(
        df.count() // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    stack_args = ", ".join(
        _encode_cell_sql(column_index, field)
        for column_index, field in enumerate(RECORD_FIELDS)
    )
    column_names = [field.name for field in RECORD_FIELDS]
    counts_df = (
        df.repartition(num_partitions, *column_names)
        .selectExpr(
            f"stack({len(RECORD_FIELDS)}, {stack_args}) AS (number, {', '.join(_VALUE_SLOTS)})"
        )
        .filter(" OR ".join(f"{slot} IS NOT NULL" for slot in _VALUE_SLOTS))
        .distinct()
        .groupBy("number")
        .agg(F.count("*").alias("distinct_count"))
        .select(
            F.lit(column_names)[F.col("number")].alias("column_name"), "distinct_count"
        )
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, shuffle_conf):
        return materialize(counts_df.repartition(1))


def _encode_cell_sql(column_index: int, field: Field) -> str:
    target_slot, template = _LOSSLESS_ENCODINGS[field.type]
    return ", ".join(
        [
            str(column_index),
            *(
                template.format(field.name) if slot == target_slot else "NULL"
                for slot in _VALUE_SLOTS
            ),
        ]
    )
