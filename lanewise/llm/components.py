"""Connected components of an edge table by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.session import checkpoint


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b): the smallest node it can reach.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    neighbour, then link each node and its smaller neighbours to the smallest of them. Every step keeps the
    components whole and the paths about halve, so the number of steps follows the logarithm of the
    longest path. Each step's edges are written to the shared folder.
    """
    edges = checkpoint(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .filter("u <> v").distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = checkpoint(small.filter("u <> v").distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    star = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return star.union(star.select(F.col("component"), "component").distinct())
