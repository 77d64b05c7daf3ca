"""Connected components of a graph held as DataFrames.

Min-label propagation with pointer jumping: every node starts with its own id as
label; each round a node takes the smallest label among itself and its neighbours,
then jumps to its label's label. Labels only decrease and stay inside the
component, so the fixed point labels every node with its component's smallest id.
Each round is a join and an aggregation; the round's result is checkpointed to the
shared checkpoint folder so the lineage stays short and lost executors recompute
one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node (``id``) with the smallest id of its component (``component``).

    ``edges`` has columns ``src`` and ``dst`` (undirected). Raises if the labels have
    not settled after ``max_rounds`` rounds."""
    shared_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels, both["src"] == labels["id"]).select(both["dst"].alias("id"), labels["label"])
        lowest = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        hop = lowest.select(F.col("id").alias("_of"), F.col("label").alias("_hop"))
        jumped = lowest.join(hop, lowest["label"] == hop["_of"], "left").select(
            "id", F.least("label", F.coalesce("_hop", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
