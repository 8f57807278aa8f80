"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step consists of an aggregation with map-side combine and a join that adaptive query execution
can split, so a high-degree node never overloads a single task. The edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    Component roots get no row of their own. Each iteration is materialized to shared storage, so
    losing an executor requires recomputing at most one iteration.
    """
    oriented_df = links_df.select(
        F.greatest(*links_df.columns), F.least(*links_df.columns)
    ).toDF("high", "low")
    edges_df = materialize(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(_find_min_neighbours(edges_df, "low"), "low", "left")
    return joined_df.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = edges_df.join(_find_min_neighbours(edges_df, "high"), "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("tangled")
    )
    return nodes_df.filter("tangled").isEmpty()
