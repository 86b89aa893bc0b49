"""Trace the warehouse table's rows back to the raw documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators import feed
from periapsis.operators.keyed import lookup
from periapsis.records import APPROACH_KEY, FEED_COLUMNS
from periapsis.sources.scratch import materialize

LOCATION_COLUMNS = ("file_name", "date_key", "entry_position")


def trace_rows(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each row's lineage status, the number of entries with its approach key, and the best match's location.

    `lineage` is 'identical', 'differs' or 'untraced'. Entries are ranked by exact match, then latest
    landing time, then first location. Comparisons are null-safe. The lake is parsed once and aggregated
    per approach and per distinct record, so duplicate approaches cause no join fan-out.
    """
    source_rank = f"struct(-unix_micros(landed_at) AS age, {', '.join(LOCATION_COLUMNS)}) AS source"
    sources_df = materialize(feed.records(feed.parse_documents(documents), source_rank))
    per_record_df = sources_df.groupBy(*FEED_COLUMNS).agg(
        F.min("source").alias("identical")
    )
    entries = sources_df.select(*APPROACH_KEY, "source").distinct()
    per_approach_df = entries.groupBy(*APPROACH_KEY).agg(
        F.count("*").alias("entries"), F.min("source").alias("other")
    )

    output_columns = (*APPROACH_KEY, "miss_distance_km", "ingestion_timestamp")
    compared_df = lookup(df, per_record_df, FEED_COLUMNS).select(
        *output_columns, "identical"
    )
    return lookup(compared_df, per_approach_df, APPROACH_KEY).selectExpr(
        *output_columns,
        "CASE WHEN identical IS NOT NULL THEN 'identical' WHEN entries > 0 THEN 'differs' ELSE 'untraced' END lineage",
        "zeroifnull(entries) AS source_entries",
        *(f"coalesce(identical, other).{name} AS {name}" for name in LOCATION_COLUMNS),
    )
