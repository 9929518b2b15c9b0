"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import stored


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Edges u-v with m, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns u, v); root is the smallest node reachable.

    Alternates two star operations: first every node's larger neighbours are linked to its
    smallest one, then its smaller neighbours are.  Chains shrink to stars in a number of
    passes that grows with the logarithm of their length.  Each pass is stored in the shared
    folder; only two sums come to the driver, to see whether anything changed.
    """
    edges, before = stored(links.where("u <> v").select("u", "v").distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").distinct()
        small = _with_smallest_neighbour(down)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
