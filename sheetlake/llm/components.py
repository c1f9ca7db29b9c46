"""Connected components of a link table, as joins that never gather the links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.blocks import checkpointed

PART_LINKS = 200_000


def components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``), each linked ``node`` with its ``label``, the least node it reaches.

    Every pass takes the least label among a node and its neighbours, then the label of that
    label, so paths shorten by half or more each time.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(both.distinct())
    parts = 1 + both.count() // PART_LINKS
    both = both.coalesce(parts)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                          .select("node", F.least("node", "near").alias("label")).coalesce(parts))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        after = checkpointed(lower.join(jump, lower.label == jump["at"], "left")
                             .select("node", "old", F.least("label", "further").alias("label")).coalesce(parts))
        if after.where("old <> label").isEmpty():
            return after.select("node", "label")
        labels = after.select("node", "label")
