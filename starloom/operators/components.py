"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stored


def _fingerprint(edges: DataFrame):
    return edges.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h"),
    ).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links(a, b)``; the component's id is its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to the larger ones, then to the smaller ones.  The number of
    edges never grows and the rounds grow with the logarithm of the graph.
    Links with a NULL end are passed over; a self-link makes a component of one.
    """
    nodes = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = nodes.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    edges = stored(edges, "components")
    before = None
    while (now := _fingerprint(edges)) != before and now["n"]:
        before = now
        # Larger neighbours of u are linked to the smallest node around u.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Smaller neighbours of u, and u itself, are linked to the smallest of them.
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(
            small.union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "components"
        )
    found = edges.groupBy("u").agg(F.min("v").alias("component_id")).withColumnRenamed("u", "node")
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return every.join(found, "node", "left").select("node", F.coalesce("component_id", "node").alias("component_id"))
