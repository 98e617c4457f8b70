"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with hooking and pointer jumping. In every round a node
learns the smallest label among itself and its neighbours, hands it on to the
node that its current label names, and then takes its label's label. Labels
only fall and stay inside the component, so the fixed point is the smallest
node id of each component; hooking and jumping together reach it in a number
of rounds that grows with the logarithm of a component's length. The loop ends
only when no label changes. Lineage is cut each round with ``checkpoint()`` in
the shared checkpoint folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id in the node's component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (direction
    ignored). Edge endpoints missing from ``nodes`` are added.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).where(F.col("a") != F.col("b")).distinct()
    adjacency = both.checkpoint()
    all_nodes = nodes.select(F.col(node).alias("v")).unionByName(adjacency.select(F.col("a").alias("v"))).distinct()
    labels = all_nodes.select("v", F.col("v").alias("label")).checkpoint()

    while True:
        nearby = (
            adjacency.join(labels, adjacency["b"] == labels["v"])
            .groupBy(F.col("a").alias("v"))
            .agg(F.min("label").alias("near"))
        )
        learned = labels.join(nearby, "v", "left").select("v", "label", F.least("label", F.coalesce("near", "label")).alias("low"))
        hooked = (
            learned.select("v", "low").unionByName(learned.where("low < label").select(F.col("label").alias("v"), "low"))
            .groupBy("v").agg(F.min("low").alias("low"))
        )
        parents = hooked.select(F.col("v").alias("parent"), F.col("low").alias("above"))
        jumped = hooked.join(parents, hooked["low"] == parents["parent"], "left").select("v", F.least("low", F.coalesce("above", "low")).alias("new"))
        state = labels.join(jumped, "v").select("v", "label", "new").checkpoint()
        labels = state.select("v", F.col("new").alias("label"))
        if state.where("new != label").isEmpty():
            return labels.select(F.col("v").alias(node), F.col("label").alias("component"))
