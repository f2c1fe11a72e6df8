"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches.

    links: one row per undirected link between the node ids in columns a and b; repeated links and
    links of a node to itself are fine, rows with a null end are ignored. Returns (node, component)
    with one row for each node of a link; an empty table of links gives an empty result.

    Each pass lets a node take the smallest label among its neighbours and then the label of that
    label, so the number of passes follows the logarithm of the longest path. Every pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")),
                   F.struct(F.col(b).alias("node"), F.col(a).alias("other")))
    sides = known.select(F.inline(ends)).distinct().checkpoint()
    labels = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = labels.checkpoint()
    while True:
        offers = (
            sides.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node").agg(F.min("component").alias("offer"))
        )
        lower = labels.join(offers, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "offer").alias("now"))
        next_step = labels.select(F.col("node").alias("now"), F.col("component").alias("beyond"))
        stepped = lower.join(next_step, "now").select(
            "node", "was", F.least("now", "beyond").alias("component")).checkpoint()
        labels = stepped.select("node", "component")
        if stepped.where("was <> component").isEmpty():
            return labels
