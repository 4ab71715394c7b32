"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); the label is the smallest node it reaches.

    Each round takes the smallest label among a node's neighbours and then the label of that label,
    so the number of rounds grows with the logarithm of the longest path. Every round reads ``links``:
    pass a saved table rather than one that is still to be computed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        best = saved(best, "components")
        jump = best.select(F.col("node").alias("via"), F.col("label").alias("far"))
        following = best.join(jump, F.col("label") == F.col("via"), "left").select(
            "node", "old", F.least("label", "far").alias("label")
        )
        following = saved(following, "components")
        labels = following.select("node", "label")
        if following.where("label <> old").isEmpty():
            return labels
