"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node takes the smallest
label among itself and its neighbours, then jumps to its label's label.
Each round is a join and an aggregate; the labels are written as a table in
the session's shared checkpoint folder every round, so lineage stays short
and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.sources import zones


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of the node's component.

    ``edges`` has columns ``src, dst``; direction and repeats do not matter.
    Nodes are compared in Spark's ordering (binary for strings).  Rounds run
    until no label changes; labels only ever decrease, so this terminates.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = zones.frozen(both.where(F.col("src") != F.col("dst")).distinct())
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = zones.frozen(labels)
    while True:
        neighbour_min = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(neighbour_min, "node").select("node", F.least("label", "nl").alias("label"))
        jumped = stepped.alias("s").join(
            stepped.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        jumped = zones.frozen(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
