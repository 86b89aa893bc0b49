"""Audit the raw data lake by comparing document headers, parsed records and the loaded table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.dates import (
    build_calendar,
    collect_distinct_dates,
    is_in_dates,
)
from periapsis.functions.feed_fields import (
    APPROACH_FIELDS,
    APPROACHES_KEY,
    ENTRY_FIELDS,
)
from periapsis.operators import feed
from periapsis.records import APPROACH_KEY, DATE_COLUMN
from periapsis.sources.scratch import materialize


def header_audit(documents: DataFrame) -> DataFrame:
    """Report each document's declared object count alongside its actual entry and output row counts."""
    counts_df = (
        feed.explode_document_entries(documents)
        .selectExpr(
            "*",
            "entry_position IS NOT NULL AS is_entry",
            "coalesce(array_size(approaches), 0) AS row_count",
        )
        .groupBy("file_name", "run_date", "element_count", "date_keys")
        .agg(
            F.expr("every(is_entry OR reason IS NULL) AS readable"),
            F.expr("count_if(is_entry) AS entries"),
            F.expr("count_if(is_entry AND reason IS NOT NULL) AS malformed_entries"),
            F.expr(
                "count_if(is_entry AND reason IS NULL AND row_count = 0) AS skipped_entries"
            ),
            F.sum("row_count").alias("approach_rows"),
        )
        .withColumn("count_matches", F.expr("element_count <=> entries"))
    )
    metrics = ["element_count", "date_keys", "entries", "count_matches"]
    metrics += ["malformed_entries", "skipped_entries", "approach_rows"]
    return counts_df.selectExpr(
        "file_name",
        "run_date",
        "readable",
        *(f"if(readable, {name}, NULL) AS {name}" for name in metrics),
    )


def objects_without_approach(documents: DataFrame) -> DataFrame:
    """Return well-formed entries that produce no rows, noting whether their approaches are absent, null or empty."""
    approaches = feed.ENTRY.at(APPROACHES_KEY)
    return (
        feed.explode_document_entries(documents)
        .filter(
            f"entry_position IS NOT NULL AND {feed.ENTRY.at(f'{APPROACHES_KEY}[0]').is_absent()} AND reason IS NULL"
        )
        .selectExpr(
            "file_name",
            "date_key",
            "entry_position",
            "run_date",
            "fields.neo_id",
            "fields.name",
            f"CASE WHEN {approaches.is_absent()} THEN 'absent' WHEN {approaches.is_null()} THEN 'null' ELSE 'empty' END cause",
        )
    )


def field_presence(documents: DataFrame) -> DataFrame:
    """Count the flat rows whose source field is absent, null or populated, by run date and column."""
    source_fields = {field.column: feed.ENTRY.at(field.path) for field in ENTRY_FIELDS}
    source_fields |= {
        field.column: feed.APPROACH.at(field.path) for field in APPROACH_FIELDS
    }
    counts_sql = ", ".join(f"""named_struct(
            'column_name', '{column}',
            'absent_rows', count_if({column} IS NULL),
            'null_rows', count_if(is_variant_null({column}))
        )""" for column in source_fields)
    return (
        feed.explode_document_entries(documents)
        .selectExpr("run_date", "entry", "explode_outer(raw_approaches) AS approach")
        .filter("approach IS NOT NULL")
        .selectExpr(
            "run_date",
            *(
                f"{source.read('variant')} AS {column}"
                for column, source in source_fields.items()
            ),
        )
        .groupBy("run_date")
        .agg(F.count("*").alias("row_count"), F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("run_date", "row_count", "inline(counts)")
        .selectExpr(
            "* EXCEPT (row_count)", "row_count - absent_rows - null_rows AS given_rows"
        )
    )


def off_date_rows(documents: DataFrame) -> DataFrame:
    """Count rows whose approach date differs from their run date, by date pair, with their outcome in a backfill."""
    is_off_date = f"approach_no IS NOT NULL AND NOT {DATE_COLUMN} <=> run_date"
    counts_df = materialize(
        feed.parse_documents(documents)
        .groupBy("run_date", DATE_COLUMN)
        .agg(
            F.count("approach_no").alias("row_count"),
            F.expr(f"count(DISTINCT if({is_off_date}, neo_id, NULL)) AS unique_neos"),
            F.count("reason").alias("rejects"),
        )
    )
    runs_df = counts_df.groupBy("run_date").agg(
        F.expr("sum(row_count) > 0 AND sum(rejects) = 0 AS loads")
    )
    outcome = f"""CASE
        WHEN NOT loads THEN 'not_loaded'
        WHEN {DATE_COLUMN} > run_date AND own_date_loads THEN 'deleted'
        ELSE 'kept'
    END"""
    return (
        counts_df.filter(f"row_count > 0 AND NOT {DATE_COLUMN} <=> run_date")
        .join(runs_df, "run_date")
        .join(
            runs_df.selectExpr(f"run_date AS {DATE_COLUMN}", "loads AS own_date_loads"),
            DATE_COLUMN,
            "left",
        )
        .selectExpr(
            "run_date",
            DATE_COLUMN,
            "row_count",
            "unique_neos",
            f"datediff({DATE_COLUMN}, run_date) AS day_offset",
            f"{outcome} AS fate",
        )
    )


def reconcile(
    documents: DataFrame, observations: DataFrame, tolerance_km: float = 1.0
) -> DataFrame:
    """Count approaches found only in the lake, only in the table or in both, and distance mismatches, by run date."""
    run_dates = collect_distinct_dates(documents, "run_date")
    combined_df = (
        feed.flatten(documents)
        .selectExpr(*APPROACH_KEY, "miss_distance_km", "true AS is_raw")
        .union(observations.selectExpr(*APPROACH_KEY, "miss_distance_km", "false"))
        .filter(is_in_dates(DATE_COLUMN, run_dates))
    )
    approaches_df = combined_df.groupBy(*APPROACH_KEY).agg(
        F.expr("count_if(is_raw) AS raw"),
        F.expr("count_if(NOT is_raw) AS stored"),
        F.expr("min(miss_distance_km) FILTER (WHERE is_raw) AS raw_km"),
        F.expr("min(miss_distance_km) FILTER (WHERE NOT is_raw) AS stored_km"),
    )
    in_both = F.expr("raw > 0 AND stored > 0")
    distance_differs = F.col("stored_km").isNull() | (
        F.expr("abs(raw_km - stored_km)") > tolerance_km
    )
    metrics = {
        "raw_rows": F.sum("raw"),
        "table_rows": F.sum("stored"),
        "only_in_raw": F.expr("count_if(stored = 0)"),
        "only_in_table": F.expr("count_if(raw = 0)"),
        "in_both": F.count_if(in_both),
        "distance_differs": F.count_if(in_both & distance_differs),
    }
    daily_df = approaches_df.groupBy(DATE_COLUMN).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        build_calendar(documents.sparkSession, run_dates, DATE_COLUMN)
        .join(daily_df, DATE_COLUMN, "left")
        .fillna(0, list(metrics))
    )


def latest_text_per_object(documents: DataFrame, key: str) -> DataFrame:
    """Return each object's latest string value for the entry field `key`, in a column of that name.

    Ties on run date are broken by the smallest value.
    """
    candidates_df = (
        feed.explode_document_entries(documents)
        .selectExpr(
            "fields.neo_id",
            "run_date",
            "reason",
            f"{feed.ENTRY.at(key).text()} AS text",
        )
        .filter("text IS NOT NULL AND neo_id IS NOT NULL AND reason IS NULL")
    )
    return candidates_df.groupBy("neo_id").agg(
        F.expr("min(struct(-unix_date(run_date), text)).text").alias(key)
    )
