"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b): the smallest node it is connected to, as (node, root).

    Edges are rewired again and again until each node points at its root: first
    a node's larger neighbours are tied to its smallest neighbour, then its
    smaller ones.  Every step is an aggregation and a join, so neither a large
    component nor a node with many edges has to fit into one task, and the
    number of steps grows with the logarithm of the largest component.  Edges
    from a node to itself and edges with a null end are ignored.
    """
    edges = _checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = larger.where("a != b")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _checkpoint(smaller.union(lowest.select("a", "low")))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _checkpoint(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
