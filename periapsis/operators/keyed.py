"""Skew-tolerant joins, filters and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.sources.inputs import estimate_size_bytes

BROADCAST_BYTES = 32 * 1024 * 1024


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to `lookup_df`, which must have a bounded number of rows per key.

    Spark broadcasts `lookup_df` if its measured size is small enough. Otherwise adaptive query execution
    splits skewed partitions of `df`. That requires both sides to come directly from a shuffle, which
    the null-safe keys ensure even when `lookup_df` was just grouped by the join keys.
    """
    aliases = {name: f"lookup_{name}" for name in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join, so full documents are streamed and never sorted.

    A DataFrame small enough for Spark to broadcast is returned unchanged.
    """
    broadcast_threshold = (
        keys_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        keys_df
        if estimate_size_bytes(keys_df) <= broadcast_threshold
        else keys_df.hint("shuffle_hash")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, partially aggregating before the shuffle."""
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS picked")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def filter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter the large table `df` to rows whose `key` appears in `filter_df`.

    The key range is pushed down to the scan. When keys are time-ordered, as dated file names are,
    the scan skips the row groups of other days. If the measured size of the keys is within
    `BROADCAST_BYTES`, they are broadcast to avoid shuffling the large table.
    """
    size = F.sum(F.octet_length(F.col(key).cast("string")) + 16)
    min_key, max_key, key_bytes = filter_df.agg(
        F.min(key), F.max(key), F.zeroifnull(size)
    ).first()
    keys_df = filter_df.select(key).distinct()
    keys_df = F.broadcast(keys_df) if key_bytes <= BROADCAST_BYTES else keys_df
    return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key))).join(
        keys_df, key, "left_semi"
    )
