"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from vanelog.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the minimum node of its component, as (node, root).

    Root nodes have no row of their own.
    """
    edges = materialize(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct edges directed from the ``high`` to the ``low`` node, excluding self-loops."""
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    return edges.filter(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return materialize(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(
        edges.join(_min_neighbours(edges, "high"), "high").select(
            source_node.alias("moved"), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("side") == "high").alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()
