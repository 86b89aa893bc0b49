"""Resolve ids linked by renames into groups, so that each object is counted once.

Groups are the connected components of the id graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators.components import find_connected_components
from periapsis.operators.keyed import lookup
from periapsis.sources.scratch import ScratchDirectory, materialize


def identity_groups(df: DataFrame) -> DataFrame:
    """Map each id to the minimum id in its group, along with the group's id count and row count."""
    with ScratchDirectory(df.sparkSession) as scratch:
        pairs_df = scratch.keep(df.groupBy("neo_id", "neo_reference_id").count())
        edges = pairs_df.filter("neo_id != neo_reference_id").selectExpr(
            "greatest(neo_id, neo_reference_id) AS high",
            "least(neo_id, neo_reference_id) AS low",
        )
        labelled_df = _count_rows_per_id(pairs_df).join(
            find_connected_components(edges, scratch),
            F.col("object_id") == F.col("high"),
            "left",
        )
        members_df = materialize(
            labelled_df.selectExpr(
                "object_id", "coalesce(low, object_id) AS group_id", "own_rows"
            )
        )
    groups_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("own_rows").alias("group_rows")
    )
    return lookup(members_df.drop("own_rows"), groups_df, ["group_id"], "inner")


def _count_rows_per_id(pairs_df: DataFrame) -> DataFrame:
    """Return every id in either id column of `pairs_df`, with the number of rows that have it as `neo_id`."""
    return (
        pairs_df.selectExpr(
            "stack(2, neo_id, count, neo_reference_id, 0L) AS (object_id, own_rows)"
        )
        .filter("object_id IS NOT NULL")
        .groupBy("object_id")
        .agg(F.sum("own_rows").alias("own_rows"))
    )
