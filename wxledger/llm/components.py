"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest among each node and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns a and b) with the smallest node it reaches.

    Returns node and component.  Nodes are tied to ever smaller neighbours, in turn for
    their larger and their smaller neighbours, until each component is a star around its
    smallest node.  The number of passes grows with the logarithm of a component's size.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "components")
        small = large.join(_lowest(large), "a").select("b", "low", "a")
        tied = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        edges = stored(tied.filter("a <> b").distinct(), "components")
