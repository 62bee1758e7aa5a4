"""Connected components of a graph given as edges between numbers or texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that edges ``a``, ``b`` connect it to.

    Alternates the large-star and small-star steps until nothing changes, which
    takes about as many turns as the logarithm of the number of nodes.  A node's
    neighbours are only aggregated and joined, never gathered.  Nodes without an
    edge to another node are left out.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        state = found
        both = edges.union(edges.select("v", "u"))
        large = both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges = checkpointed(small.distinct())
