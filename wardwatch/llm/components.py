"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph: ``edges(a, b)`` to ``(node, component)``.

    The label is the smallest node of the component.  Each round points every
    node at its smallest neighbour and that neighbour's own, and replaces the
    ends of all edges by where they point; edges inside one point vanish.  With
    node numbers that are random (hashes), the number of rounds grows with the
    logarithm of the graph.  Only counts reach the driver.  Edges with a null end
    are ignored, and an edge from a node to itself gives that node its own label.
    """
    edges = cut_lineage(edges.select("a", "b").dropna())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    edges = cut_lineage(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("points_at"))
        nearest = cut_lineage(nearest)
        target = nearest.select(F.col("node").alias("points_at"), F.col("points_at").alias("root"))
        moves = cut_lineage(nearest.join(target, "points_at").select("node", "root"))
        labels = cut_lineage(labels.join(moves, labels.component == moves.node, "left").select(
            labels.node, F.coalesce("root", "component").alias("component")))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = cut_lineage(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels
