"""Find the connected components of a graph given as a DataFrame of edges.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014), which never add edges and need about log n iterations for a chain of n
nodes. Both steps compute a minimum per node and join it back to the edges, so no task ever collects
a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periapsis.operators.keyed import lookup
from periapsis.sources.scratch import ScratchDirectory


def find_connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Rewire `high`-to-`low` edges until every node points directly to the minimum node of its component."""
    while True:
        edges = scratch.keep(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours_df, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other lower neighbours to that minimum."""
    rewired_df = lookup(edges, _min_neighbours(edges), ["high"], "inner").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum lower neighbour, with a sort-merge join hint.

    One row per node is too large to broadcast, even when the edge files are small.
    """
    return edges.groupBy("high").agg(F.min("low").alias("least")).hint("merge")
