"""Connected components of a graph, by shuffled joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the component
    is the smallest node that links reach.

    Every round takes the smallest component among a node's neighbours, then
    that component's own, so chains shorten quickly.  Each round is written to
    the shared folder.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        jumped = saved(lower.join(target, "component").select(
            "node", "old", F.least("component", "beyond").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.filter("old <> component").isEmpty():
            return labels
