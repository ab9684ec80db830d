"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.sources.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); component is the smallest node reached.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of links never grows, and rounds grow with the logarithm of a
    component's size. Nodes can be of any type that has an order. Nodes
    without a link are not returned.
    """
    up = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()  # from larger to smaller
    seen = None
    while True:
        both = up.union(up.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = both.join(least, both.a == least.n).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        up = up.join(least, up.a == least.n).select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a <> b").distinct()
        up = stored(up, "links")
        state = up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return up.select(F.col("a").alias("node"), F.col("b").alias("component")).union(up.select("b", "b").distinct())
        seen = state
