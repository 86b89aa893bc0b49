"""Deduplicate flat records to one row per approach. Keys containing a null never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators.keyed import get_latest_per_key, lookup
from periapsis.records import APPROACH_KEY

HAS_KEY = f"({' AND '.join(f'{name} IS NOT NULL' for name in APPROACH_KEY)})"


def find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return the complete approach keys that occur in more than one row."""
    return (
        rows.filter(HAS_KEY)
        .groupBy(*APPROACH_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def deduplicate(rows: DataFrame) -> DataFrame:
    """Keep the most recently ingested row of each approach, and all rows without a complete key.

    Ties are broken by the remaining columns in ascending order, so input order doesn't matter. Partial
    aggregation means an approach with many duplicates shuffles only one row per task.
    """
    non_key_columns = [name for name in rows.columns if name not in APPROACH_KEY]
    latest_row = F.expr(
        f"min(struct(-unix_micros(ingestion_timestamp), {', '.join(non_key_columns)})) AS best"
    )
    latest_df = rows.filter(HAS_KEY).groupBy(*APPROACH_KEY).agg(latest_row)
    output_columns = (
        name if name in APPROACH_KEY else f"best.{name}" for name in rows.columns
    )
    return latest_df.selectExpr(*output_columns).union(rows.filter(f"NOT {HAS_KEY}"))


def get_latest_staged_records(staged_df: DataFrame) -> DataFrame:
    """Return the most recently ingested staged record for each complete key, as a flat record."""
    latest_df = get_latest_per_key(
        staged_df.filter(HAS_KEY).drop("run_id"),
        APPROACH_KEY,
        ["ingestion_timestamp", "record_id"],
    )
    return latest_df.drop("record_id")


def upsert(rows: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `rows`, replacing all rows with a matching approach key and inserting the rest."""
    unchanged_df = lookup(
        rows, updates_df.select(*APPROACH_KEY), APPROACH_KEY, "left_anti"
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)
