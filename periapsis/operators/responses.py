"""Validate feed API responses and compare them with the documents they would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.functions.json_values import parse_json
from periapsis.operators import feed
from periapsis.operators.keyed import get_latest_per_key, filter_by_keys
from periapsis.records import APPROACH_KEY, FEED_COLUMNS

FETCH_ORDER = ("fetched_at", "response_id")


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for responses with status 200 and a valid JSON payload."""
    reason_sql = f"""CASE
        WHEN http_status IS NULL THEN 'no status'
        WHEN http_status != 200 THEN concat('status ', http_status)
        WHEN payload IS NULL THEN 'no payload'
        WHEN NOT is_json THEN '{feed.INVALID_JSON_REASON}'
    END"""
    return parse_json(responses_df, "payload").selectExpr(
        "* EXCEPT (parsed, is_json)", f"{reason_sql} AS reason"
    )


def filter_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that passed `validate_responses`."""
    return validated_df.filter("reason IS NULL").drop("reason", "http_status")


def get_latest_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each file."""
    return get_latest_per_key(
        filter_valid_responses(validated_df), ["file_name"], FETCH_ORDER
    )


def get_skipped_responses(validated_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the responses not in `latest_df`, with the reason each was skipped."""
    return validated_df.join(latest_df, "response_id", "left_anti").selectExpr(
        "response_id",
        "file_name",
        "run_date",
        "fetched_at",
        "coalesce(reason, 'superseded') AS reason",
    )


def landing_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each document in the lake as kept, replaced or added relative to `before_df`."""
    existing_df = before_df.selectExpr("file_name", "true AS was_there")
    metadata_df = after_df.withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    ).drop("payload")
    return metadata_df.join(existing_df, "file_name", "left").selectExpr(
        "file_name",
        "CASE WHEN response_id IS NULL THEN 'kept' WHEN was_there THEN 'replaced' ELSE 'added' END AS action",
        "run_date",
        "landed_at",
        "response_id",
        "payload_bytes",
    )


def find_revisions(documents_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the approaches that landing `responses_df` would add, remove or revise in `documents_df`.

    A file's old and new payloads are flattened in the same task. An approach is revised if any of its
    distinct rows appears in only one version, so formatting, ordering and duplicates are ignored.
    """
    latest_df = responses_df.join(
        get_latest_valid_responses(validate_responses(responses_df).drop("payload")),
        "response_id",
        "left_semi",
    )
    new_payloads_df = latest_df.selectExpr("file_name", "payload AS new_payload")
    versions_df = (
        filter_by_keys(documents_df, responses_df, "file_name")
        .join(new_payloads_df, "file_name")
        .filter("payload != new_payload")
        .selectExpr(
            "file_name",
            "stack(2, false, payload, true, new_payload) AS (is_new, payload)",
        )
    )
    distinct_df = (
        feed.records(feed.parse_documents(versions_df), "file_name", "is_new")
        .groupBy("file_name", *FEED_COLUMNS)
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    )
    approaches_df = distinct_df.groupBy("file_name", *APPROACH_KEY).agg(
        F.expr("bool_or(old = 0 OR new = 0) AS differs"),
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.expr("min(miss_distance_km) FILTER (WHERE old > 0) AS old_miss_distance_km"),
        F.expr("min(miss_distance_km) FILTER (WHERE new > 0) AS new_miss_distance_km"),
    )
    return approaches_df.filter("differs").selectExpr(
        "file_name",
        *APPROACH_KEY,
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'revised' END AS change",
        "old_rows",
        "new_rows",
        "old_miss_distance_km",
        "new_miss_distance_km",
    )
