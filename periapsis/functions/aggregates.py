"""Aggregate expressions over flattened records, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_PRECISION = 14


def any_true(flag: Column | str) -> Column:
    """Return whether any row in the group has the flag set. Null flags count as false."""
    return F.count_if(flag) > 0


def positive_or_null(measurement: str) -> Column:
    """Return the measurement, or null if it is negative or 0 (the loader's default for a missing key)."""
    return F.expr(f"if({measurement} > 0, {measurement}, NULL)")


def object_sketch(condition: str = "true") -> Column:
    """Build a mergeable HyperLogLog sketch of the object IDs in rows matching `condition`.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.expr(f"if(neo_id IS NOT NULL AND {condition}, xxhash64(neo_id), NULL)"),
        SKETCH_PRECISION,
    )
