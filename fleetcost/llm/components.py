"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.sources.snapshots import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (columns ``a``, ``b``).

    Each step points every node's neighbours at the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes; the
    number of steps grows with the logarithm of the longest path. Edges stay
    tables throughout, at most as many as were given.
    """
    edges = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low")))
        large = cut_lineage(both.join(smallest, "node").filter("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct())
        lowest = cut_lineage(large.groupBy("node").agg(F.min("parent").alias("low")))
        small = large.join(lowest, "node")
        edges = cut_lineage(small.filter("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent")).union(lowest.select("node", F.col("low").alias("parent"))).distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select("node", F.col("parent").alias("component")).union(edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        state = now
