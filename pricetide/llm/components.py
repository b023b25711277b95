"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from pricetide.llm.scratch import Scratch
from pricetide.llm.skew import with_group_aggregates


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given (node, other) edges, return (node, root) for every non-root node.

    A component's root is its smallest node. Iterates until every component is a star, which takes
    a number of steps polylogarithmic in the longest path. No task holds all neighbours of a node.
    """
    min_node = F.min(least("node", "other")).alias("lowest")
    edges = scratch.save(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        large_star = with_group_aggregates(
            edges.union(edges.select("other", "node")), "node", min_node
        )
        edges = _canonicalize_edges(
            large_star.filter(col("other") > col("node")).select("other", "lowest")
        )
        small_star = with_group_aggregates(edges, "node", min_node)
        edges = scratch.save(
            _canonicalize_edges(
                small_star.select(explode(array("node", "other")), "lowest")
            )
        )
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    return oriented.filter(col("node") != col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
