"""Landing, flattening and auditing raw feed documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periapsis.operators import (
    feed,
    feed_audit,
    feed_drift,
    lineage,
    responses,
    versions,
)
from periapsis.plans import lake
from periapsis.queries.common import (
    CLOCK,
    documents,
    observations,
    create_seeded_warehouse,
)
from periapsis.sources import inputs
from periapsis.sources.scratch import materialize
from periapsis.sources.warehouse import Warehouse


def land_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses and report whether each document in the lake was kept, replaced or added."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_feeds")
    lake.land_responses(warehouse, inputs.read(spark, data_dir, "feed_responses"))
    return responses.landing_report(
        inputs.read(spark, data_dir, "raw_feeds"), lake.read_documents(warehouse)
    )


def unlanded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses skipped during landing, with the reason: an error, a malformed body or a later fetch."""
    validated_df = materialize(
        responses.validate_responses(
            inputs.read(spark, data_dir, "feed_responses")
        ).drop("payload")
    )
    return responses.get_skipped_responses(
        validated_df, responses.get_latest_valid_responses(validated_df)
    )


def raw_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored version of each document, with its validity period."""
    warehouse = Warehouse.temporary(spark)
    landed_df, fetched_df = (
        inputs.read(spark, data_dir, name) for name in ("raw_feeds", "feed_responses")
    )
    lake.record_versions(warehouse, landed_df, fetched_df)
    return versions.with_validity(warehouse.raw_versions.read())


def archive_raw_feeds(
    spark: SparkSession, data_dir: str, as_of: date = CLOCK.date(), keep_days: int = 30
) -> DataFrame:
    """Archive old documents and return document and byte counts per run date and storage tier."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_feeds")
    lake.archive(warehouse, as_of, keep_days)
    return lake.build_tier_report(warehouse)


def flatten_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed documents and entries into one typed row per object and close approach."""
    return feed.flatten(documents(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents and entries that the loader rejects, and return them with the reason."""
    quarantine = Warehouse.temporary(spark).feed_quarantine
    quarantine.append(
        feed.select_rejects(feed.parse_documents(documents(spark, data_dir)))
    )
    return quarantine.read().drop("raw_content")


def feed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's declared object count with its actual contents and the loader's output."""
    return feed_audit.header_audit(documents(spark, data_dir))


def objects_without_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed objects that the loader skips because they have no close approach."""
    return feed_audit.objects_without_approach(documents(spark, data_dir))


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated values, explicit nulls and missing keys in the feed per date and column."""
    return feed_audit.field_presence(documents(spark, data_dir))


def feed_off_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows dated outside their run date, and whether a backfill retains them."""
    return feed_audit.off_date_rows(documents(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed in the feed, and when each was first and last seen."""
    return feed_drift.schema_drift(documents(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approaches that new fetches add, remove or revise compared with the landed documents."""
    landed_df, fetched_df = (
        inputs.read(spark, data_dir, name) for name in ("raw_feeds", "feed_responses")
    )
    return responses.find_revisions(landed_df, fetched_df)


def reconcile_raw_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the lake, reporting missing, extra and stale approaches per date."""
    return feed_audit.reconcile(
        documents(spark, data_dir), observations(spark, data_dir)
    )


def trace_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each table row to the document and entry containing its approach, and report whether they match."""
    return lineage.trace_rows(observations(spark, data_dir), documents(spark, data_dir))
