"""Connected components of an edge table, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b longs); a component is named by its least node.

    Each round moves the larger neighbours of every node to its least
    neighbour, then the smaller ones, until nothing moves: about log n rounds,
    and one or two for groups around a centre.  Minima are combined before
    they are shuffled and no neighbour list is gathered, so a node may have
    any number of neighbours.
    """
    links = materialize(edges.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialize(small.filter("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("node", "component")
