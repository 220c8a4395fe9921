"""Connected components of a bipartite link table by iterated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import stored


def components(links: DataFrame, node: str, via: str, rounds: int | None = None) -> DataFrame:
    """Label each node with the smallest node reachable through shared ``via`` values.

    ``links`` holds (node, via) pairs: two nodes are linked when they share a
    ``via`` value.  Each round moves the smallest label from nodes to their via
    values and back, as two grouped minimums (partial aggregation keeps a hot via
    value cheap).  Each round's labels (one row per node) are written to the
    cluster's shared folder, so a round never recomputes earlier ones and a lost
    executor only repeats the current round.  Labels only decrease, so the rounds
    end (after about the graph's diameter), when no label changes.
    Returns (node, component) with component = smallest node of the component.

    With ``rounds``, only so many are made.  Nodes with equal labels are then surely
    connected, but connected nodes may still have different labels.
    """
    pairs = stored(links.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct())
    known, done = pairs.withColumn("label", F.col("n")), 0
    while True:
        lowest = known.groupBy("v").agg(F.min("label").alias("low"))
        labels = stored(known.join(lowest, "v").groupBy("n")
                        .agg(F.min("low").alias("label"), F.first("label").alias("old")))
        done += 1
        if done == rounds or labels.where("label != old").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
        known = pairs.join(labels.select("n", "label"), "n")
