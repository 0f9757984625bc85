"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import shared_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that lost executors don't repeat the work before it."""
    place = f"{shared_dir(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(place)
    return table.sparkSession.read.schema(table.schema).parquet(place)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours and then
    that label's own label, which halves the length of chains.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("before"))
        of_label = labels.select(F.col("node").alias("at"), F.col("component").alias("far"))
        moved = stored(lower.join(of_label, F.col("next") == F.col("at"), "left").select(
            "node", F.least("next", "far").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return labels
