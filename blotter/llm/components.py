"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node of `links` (columns a and b).

    The root is the smallest node of the component. Each pass hangs the
    neighbours of every node under their smallest member, first the larger
    ones, then the smaller ones; a few passes turn every component into one
    star. Neighbours are reduced to a minimum by a grouped aggregation and
    joined back, so a hub never has to be held in one task. Null nodes and
    links of a node with itself are ignored; no links give an empty table.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select("lo", "lo")).distinct()
        seen = state
        edges = materialize(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node under its smallest neighbour."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        edges.select("lo", "hi"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(smallest, "node").select(
        F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(smallest, "hi").where("lo <> least").select(
        F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(smallest.select("hi", F.col("least").alias("lo"))).distinct()
