"""Connected components of a node-key graph, by min-label propagation.

Nodes are linked when they share a key.  Each round, every key takes the
least label among its nodes and every node the least label among its keys;
labels only decrease, so the loop ends when a round changes nothing, after at
most as many rounds as the longest chain of links.  Each round's labels are
checkpointed to the shared checkpoint folder, cutting the lineage so a long
chain of rounds neither grows the plan nor recomputes from scratch after a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import checkpointed


def connected_components(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``links`` holds (node, key) pairs.  Returns one row per node with
    ``component`` = the least node id in its component."""
    edges = checkpointed(links.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct())
    labels = edges.groupBy("node").agg(F.min("node").alias("label"))
    while True:
        per_key = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        per_node = edges.join(per_key, "key").groupBy("node").agg(F.min("key_label").alias("reached"))
        updated = checkpointed(labels.join(per_node, "node").select(
            "node",
            F.least("label", "reached").alias("label"),
            (F.col("reached") < F.col("label")).alias("changed"),
        ))
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))


def with_component_size(components: DataFrame, node: str, component: str = "component") -> DataFrame:
    """Adds ``size`` = nodes in the component.  Sizes are a grouped count
    joined back, so a giant component is counted by many tasks."""
    sizes = components.groupBy(component).agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, component)
