"""Assign version numbers to the successive versions of each raw document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periapsis.operators.keyed import get_latest_per_key, lookup
from periapsis.sources.scratch import ScratchDirectory

# A document that was in the lake before any fetch was recorded sorts first, regardless of its landing time.
VERSION_SORT_KEY = (
    "struct(response_id IS NOT NULL AS is_fetch, valid_from, response_id)"
)


def detect_new_versions(
    candidates: DataFrame, history: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the `file_name`, `response_id` and `version` of each candidate that differs from its predecessor.

    Numbering continues from each file's `history`. History is append-only, so candidates that sort
    at or before the file's current version are skipped. Payloads are compared by `digest`.
    """
    columns = ("file_name", "response_id", f"{VERSION_SORT_KEY} AS place", "digest")
    current_versions = get_latest_per_key(
        history.selectExpr(*columns, "version"), ["file_name"], ["version"]
    ).selectExpr(
        "file_name",
        "place AS current_place",
        "digest AS current_digest",
        "version AS current_version",
    )
    newer_candidates = scratch.keep(
        lookup(candidates.selectExpr(*columns), current_versions, ["file_name"]).filter(
            "current_version IS NULL OR place > current_place"
        )
    )
    # A file can have any number of fetches, so range-partition them into evenly sized slices to avoid skew.
    # Each slice is numbered independently, then offset by the number of versions in the preceding slices.
    sliced = scratch.keep(
        newer_candidates.repartitionByRange("file_name", "place").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy("file_name", "slice").orderBy("place")
    flagged = sliced.withColumn(
        "changes", F.col("digest") != F.lag("digest").over(slice_window)
    ).withColumn("changes_so_far", F.count_if("changes").over(slice_window))
    return (
        flagged.join(_get_slice_start_versions(flagged), ["file_name", "slice"])
        .filter("coalesce(changes, opens_with_change)")
        .selectExpr(
            "file_name",
            "response_id",
            "cast(first_version + changes_so_far AS int) AS version",
        )
    )


def with_validity(history: DataFrame) -> DataFrame:
    """Return each stored version with its SCD Type 2 validity interval and `is_current` flag."""
    successors = history.selectExpr(
        "file_name", "version - 1 AS version", "valid_from AS valid_to"
    )
    return history.join(successors, ["file_name", "version"], "left").selectExpr(
        "file_name",
        "version",
        "response_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "payload_bytes",
    )


def _get_slice_start_versions(flagged: DataFrame) -> DataFrame:
    """Return, per file and slice, the version of the first row and whether that row starts a new version."""
    file_window = Window.partitionBy("file_name").orderBy("slice")
    previous_digest = F.coalesce(
        F.lag("last_digest").over(file_window), "current_digest"
    )
    cumulative_versions = F.sum(
        F.col("changes") + F.col("opens_with_change").cast("int")
    ).over(file_window)
    return (
        flagged.groupBy("file_name", "slice", "current_digest", "current_version")
        .agg(
            F.min_by("digest", "place").alias("first_digest"),
            F.max_by("digest", "place").alias("last_digest"),
            F.count_if("changes").alias("changes"),
        )
        .withColumn(
            "opens_with_change", ~F.col("first_digest").eqNullSafe(previous_digest)
        )
        .withColumn(
            "first_version",
            F.zeroifnull("current_version") + cumulative_versions - F.col("changes"),
        )
        .select("file_name", "slice", "opens_with_change", "first_version")
    )
