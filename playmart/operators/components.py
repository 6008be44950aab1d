"""Connected components via joins and aggregations, using scratch storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `src`, `dst` with its `component` (minimum node).

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). The iteration
    count is logarithmic in path length, and a node's neighbours are never collected in one task.
    Nodes that have only self-loops are excluded.
    """
    with Scratch(edges.sparkSession) as scratch:
        links = edges.filter(F.col("src") != F.col("dst")).select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        links = scratch.store(links.distinct())
        while not _is_star_forest(links):
            links = scratch.store(_small_star(scratch.store(_large_star(links))))
        members = links.select(
            F.explode(F.array("high", "low")).alias("node"),
            F.col("low").alias("component"),
        )
        return materialize(members.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"])
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of exactly one centre."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_leaf").alias("centres"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("centres") > 0) & (F.col("links") > 1)).isEmpty()
