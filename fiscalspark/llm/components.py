"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (`root`) of the component of every other node (`node`).

    edges has the columns a and b.  Each round hangs the larger neighbours of a node, then the smaller
    ones, on the smallest of them; it takes about as many rounds as the logarithm of the longest path,
    and no round has more edges than the one before.  Nodes without edges, and roots, have no row.
    """
    state = None
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
