"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import join_lookup
from matchcast.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``least``.

    Each component's minimum node is omitted, as are nodes that have only self-loops. The number
    of iterations is logarithmic in the longest path, and the edge count never grows. Neighbours
    are aggregated to a minimum, so a high-degree node's edges are never collected in one task.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = checkpoint(edge_list.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star_step(checkpoint(_large_star_step(edges))))
    return edges.selectExpr("high AS node", "low AS least")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_between")
    )
    return nodes.filter("is_between").isEmpty()
