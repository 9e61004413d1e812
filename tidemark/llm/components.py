"""Connected components of a graph given as links, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Each round takes the smallest label among the neighbours and then the label of that label, so
    the rounds grow with the logarithm of the longest path. Only per-node minima are shuffled, and
    lineage is cut in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("label")
    )
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("was"), F.least("label", "near").alias("next")
        )
        target = lower.select(F.col("node").alias("via"), F.col("next").alias("label"))
        labels = (
            lower.join(target, lower["next"] == target["via"])
            .select("node", "was", F.least("next", "label").alias("label"))
            .checkpoint()
        )
        if labels.where("label != was").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
