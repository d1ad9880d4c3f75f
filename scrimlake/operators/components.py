"""Connected components of a graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
shortens every path by a constant factor and never adds edges. A node's neighbours are only
aggregated and joined, never collected into a list, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.operators.joins import join_skewed
from scrimlake.sources.storage import materialize


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each `node` that has an edge to another with the minimum node of its `component`."""
    links = edges.select(
        F.greatest(source, target).alias("node"),
        F.least(source, target).alias("component"),
    ).filter("node != component")
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    return join_skewed(edges, min_neighbours, ["component"], "left").select(
        "node", F.coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.expr("if(component = least, node, component)")
    return (
        join_skewed(edges, _min_neighbours(edges), ["node"])
        .select(relinked_node.alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: any node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, leads_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("leads_down").alias("leads_down"), F.count("*").alias("degree")
    )
    return degrees.filter("leads_down AND degree > 1").isEmpty()
