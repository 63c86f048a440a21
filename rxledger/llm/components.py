"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (a, b) names; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  Both only
    take minima per node and join them back, so a node with very many links is
    pre-aggregated and its join can be split.  Links with nulls or of a node to
    itself are ignored; no links give no rows.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        edges = edges.where("high > low").distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        near = edges.join(least, "high")
        edges = (
            near.select(F.col("low").alias("high"), F.col("root").alias("low"))
            .where("high > low")
            .union(least.select("high", F.col("root").alias("low")))
            .distinct()
            .checkpoint()
        )
        found = edges.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
