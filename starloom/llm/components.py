"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.llm.storage import materialize


def _stars(links: DataFrame, nodes: Observation | None = None) -> DataFrame:
    """Link every neighbour u of a node, and the node itself, to the smallest of them all.

    The minimum is combined before the shuffle, and only links are joined, so
    a node with very many neighbours is split like any skewed join key.
    ``nodes`` counts the nodes on the way.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if nodes:
        least = least.observe(nodes, F.count(F.lit(1)).alias("n"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (columns a and b, not null).

    Returns node and component, the smallest node of its component.  Links to
    the node itself are allowed.  Alternates two steps: larger neighbours are
    linked to a node's smallest neighbour, then smaller ones are.  Both keep
    the components and the nodes, and after a number of rounds that grows with
    the logarithm of their size, each node has one link left, to its
    component's smallest one.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.select("a", "b")
    while True:
        nodes, left = Observation(), Observation()
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        large = _stars(both, nodes).where(b >= a).select(b.alias("a"), F.least("a", "least").alias("b"))
        small = _stars(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).distinct()
        edges = materialize(small.observe(left, F.count(F.lit(1)).alias("n")), "links")
        if left.get.get("n", 0) == nodes.get.get("n", 0):
            return edges.select(a.alias("node"), b.alias("component"))
