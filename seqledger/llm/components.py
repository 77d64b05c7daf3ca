"""Connected components by alternating star contraction.

Every node links to the smallest node among its neighbours and itself; larger neighbours
first, then smaller ones. Each pair of steps shortens all paths, until every component is
one star around its smallest node. A node's neighbours are only ever
aggregated to their minimum, so a node with many neighbours is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.session import materialise


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every edge (a, b) runs from a centre a to a b that has no other edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("leaf")).distinct().unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("leaf")))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("leaf").alias("leaf")).where("leaf = 1 and n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Nodes of the undirected ``edges`` (``a``, ``b``: longs, ``a`` != ``b``) as ``node``
    with the smallest node of their component as ``component``."""
    now = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    while True:
        around = _both_ways(now)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = around.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()
        # Here every edge runs from a smaller node a to a larger node b.
        lowest = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(lowest, "b")
        now = materialise(
            smaller.select(F.col("low").alias("a"), "b")
            .unionByName(smaller.where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b")))
            .distinct(),
            "edges",
        )
        if _are_stars(now):
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
