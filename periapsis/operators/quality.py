"""Data quality checks for flattened records. Each check returns its violations and passes if there are none."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import date_sql, epoch_day
from periapsis.records import (
    APPROACH_KEY,
    DATE_COLUMN,
    MEASUREMENT_COLUMNS,
    RECORD_COLUMNS,
)

REQUIRED_COLUMNS = ("neo_id", "observation_date", "absolute_magnitude_h")

# Row-level predicates. They never evaluate to null: a null measurement is not a violation.
IS_MISSING_REQUIRED = f"({' OR '.join(f'{name} IS NULL' for name in REQUIRED_COLUMNS)})"
HAS_NEGATIVE = f"({' OR '.join(f'({name} IS NOT NULL AND {name} < 0)' for name in MEASUREMENT_COLUMNS)})"
DIAMETERS_SWAPPED = (
    "((estimated_diameter_min_meters > estimated_diameter_max_meters) IS TRUE)"
)

ROW_CHECKS = {
    "required_fields": IS_MISSING_REQUIRED,
    "non_negative": HAS_NEGATIVE,
    "diameter_order": DIAMETERS_SWAPPED,
}
CHECK_NAMES = (*ROW_CHECKS, "duplicates", "load_present")

KM_PER_ASTRONOMICAL_UNIT = 149_597_870.7
KM_PER_LUNAR_DISTANCE = 384_400.0


def missing_required_fields(df: DataFrame) -> DataFrame:
    """Return rows with a null object ID, date or magnitude."""
    return df.filter(IS_MISSING_REQUIRED).withColumn(
        "missing_fields", _matching_column_names(REQUIRED_COLUMNS, "IS NULL")
    )


def negative_measurements(df: DataFrame) -> DataFrame:
    """Return rows with a negative diameter, velocity or distance."""
    return df.filter(HAS_NEGATIVE).withColumn(
        "negative_fields", _matching_column_names(MEASUREMENT_COLUMNS, "< 0")
    )


def swapped_diameters(df: DataFrame) -> DataFrame:
    """Return rows whose minimum diameter exceeds their maximum diameter."""
    excess = F.col("estimated_diameter_min_meters") - F.col(
        "estimated_diameter_max_meters"
    )
    return df.filter(DIAMETERS_SWAPPED).withColumn("excess_meters", excess)


def duplicate_objects(df: DataFrame) -> DataFrame:
    """Return duplicate (object, date) keys. A single distinct epoch indicates a repeated load."""
    return (
        df.groupBy("neo_id", DATE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("epoch_close_approach")).alias("distinct_epochs"),
            F.min("ingestion_timestamp").alias("first_ingested_at"),
            F.max("ingestion_timestamp").alias("last_ingested_at"),
        )
        .filter("row_count > 1")
    )


def missing_loads(df: DataFrame, load_runs_df: DataFrame) -> DataFrame:
    """Return execution dates that have no rows, with the state of their latest run."""
    runs_df = load_runs_df.groupBy(F.col("run_date").alias("execution_date")).agg(
        F.count("*").alias("runs"),
        F.expr("max(struct(queued_at, run_id, state)) AS last"),
    )
    loaded_dates_df = df.select(F.col(DATE_COLUMN).alias("execution_date")).distinct()
    return runs_df.join(loaded_dates_df, "execution_date", "left_anti").selectExpr(
        "execution_date",
        "runs",
        "last.run_id AS last_run_id",
        "last.state AS last_state",
    )


def violations(df: DataFrame, execution_date: date) -> DataFrame:
    """Run all five checks and return one row per violation, with its `check_name` and affected `row_count`.

    The three row-level checks share one scan. Of the record columns, duplicates populate only the
    object ID and date, and a missing load populates only the date.
    """
    failed_checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in ROW_CHECKS.items()
    )
    invalid_df = (
        df.filter(" OR ".join(ROW_CHECKS.values()))
        .selectExpr(
            *RECORD_COLUMNS,
            "1L AS row_count",
            f"explode(array({failed_checks_sql})) AS check_name",
        )
        .filter("check_name IS NOT NULL")
    )
    duplicates_df = duplicate_objects(df).selectExpr(
        "neo_id", DATE_COLUMN, "row_count", "'duplicates' AS check_name"
    )
    missing_load_df = (
        df.filter(f"{DATE_COLUMN} = {date_sql(execution_date)}")
        .selectExpr(
            f"{date_sql(execution_date)} AS {DATE_COLUMN}",
            "count(*) AS row_count",
            "'load_present' AS check_name",
        )
        .filter("row_count = 0")
    )
    table_violations_df = duplicates_df.unionByName(
        missing_load_df, allowMissingColumns=True
    )
    return invalid_df.unionByName(table_violations_df, allowMissingColumns=True)


def suite_report(violations_df: DataFrame) -> DataFrame:
    """Summarize the output of `violations` as one pass/fail row for each of the five checks."""
    counts_df = violations_df.agg(
        *(F.expr(f"count_if(check_name = '{name}') AS {name}") for name in CHECK_NAMES)
    )
    return counts_df.unpivot(
        [], list(CHECK_NAMES), "check_name", "violations"
    ).selectExpr("*", "violations = 0 AS passed")


def row_check_counts(among: str = "true") -> list[Column]:
    """Build aggregates that count failures of each row-level check in rows matching the SQL predicate `among`."""
    checks = {
        "required_rows": IS_MISSING_REQUIRED,
        "negative_rows": HAS_NEGATIVE,
        "diameter_rows": DIAMETERS_SWAPPED,
    }
    return [
        F.expr(f"count_if({among} AND {condition}) AS {name}")
        for name, condition in checks.items()
    ]


def batch_verdicts(batches_df: DataFrame) -> DataFrame:
    """Count violations of the five checks in each staged run's batch, and flag whether it can be published."""
    object_counts_df = batches_df.groupBy(
        "run_id", "run_date", "neo_id", DATE_COLUMN
    ).agg(F.count("*").alias("row_count"), *row_check_counts())
    count_exprs = {
        "required_violations": "sum(required_rows)",
        "negative_violations": "sum(negative_rows)",
        "diameter_violations": "sum(diameter_rows)",
        "duplicate_violations": "count_if(row_count > 1)",
        "load_violations": f"if(count_if({DATE_COLUMN} = run_date) = 0, 1L, 0L)",
    }
    return (
        object_counts_df.groupBy("run_id", "run_date")
        .agg(
            F.sum("row_count").alias("batch_rows"),
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        )
        .selectExpr("*", f"{' + '.join(count_exprs)} = 0 AS published")
    )


def scorecard(df: DataFrame) -> DataFrame:
    """Return daily counts of rows failing each check, and the fraction of rows passing all checks."""
    object_counts_df = df.groupBy(DATE_COLUMN, "neo_id").agg(
        F.count("*").alias("copies"),
        *row_check_counts(),
        F.expr(f"count_if(NOT ({' OR '.join(ROW_CHECKS.values())})) AS sound_rows"),
    )
    return (
        object_counts_df.groupBy(DATE_COLUMN)
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                F.sum(name).alias(name)
                for name in ("required_rows", "negative_rows", "diameter_rows")
            ),
            F.expr("sum(if(copies > 1, copies, 0)) AS duplicate_rows"),
            F.expr("sum(if(copies > 1, 0, sound_rows)) AS clean_rows"),
        )
        .selectExpr(
            "*",
            "clean_rows / row_count AS clean_share",
            "clean_rows = row_count AS passed",
        )
    )


def distance_unit_mismatches(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return rows whose miss distances differ after conversion to kilometres, ignoring nulls and the default 0."""
    distance_km = F.nullifzero("miss_distance_km")

    def exceeds_tolerance(column: str, km_per_unit: float) -> Column:
        return (
            F.abs(F.nullifzero(column) * km_per_unit - distance_km)
            > tolerance * F.abs(distance_km)
        ).eqNullSafe(True)

    return df.select(
        *APPROACH_KEY,
        "miss_distance_km",
        "miss_distance_astronomical",
        "miss_distance_lunar",
        exceeds_tolerance("miss_distance_astronomical", KM_PER_ASTRONOMICAL_UNIT).alias(
            "astronomical_mismatch"
        ),
        exceeds_tolerance("miss_distance_lunar", KM_PER_LUNAR_DISTANCE).alias(
            "lunar_mismatch"
        ),
    ).filter("astronomical_mismatch OR lunar_mismatch")


def epoch_date_mismatches(df: DataFrame) -> DataFrame:
    """Return rows whose approach timestamp falls on a different UTC day from their observation date."""
    epoch = F.col("epoch_close_approach")
    observation_day = F.unix_date(DATE_COLUMN)
    return df.select(
        *APPROACH_KEY,
        (epoch_day(epoch, ticks_per_second=1000) - observation_day).alias("day_offset"),
        (epoch_day(epoch) == observation_day).alias("looks_like_seconds"),
    ).filter("day_offset != 0")


def _matching_column_names(columns: tuple[str, ...], predicate: str) -> Column:
    names_sql = ", ".join(f"if({name} {predicate}, '{name}', NULL)" for name in columns)
    return F.expr(f"concat_ws(',', {names_sql})")
