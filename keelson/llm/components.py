"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b`` in any order; repeated links
    and self-links change nothing. Returns ``node``, ``component`` for each node
    that has a link, or no rows if there are none.

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. Each
    step is a keyed minimum and a join, so a node with very many neighbours is
    combined before the shuffle and never gathered.
    """
    edges = stored(_ordered(links.select("a", "b")), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _ordered(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))

        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_ordered(small.unionByName(smallest.withColumnRenamed("low", "b"))), "component-links")

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
