"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for columns ``a`` and ``b``.

    Each round every node takes the smallest label around it and then that
    label's own label, so chains shorten by half a round. Only the number of
    changed labels reaches the driver. Nodes are numbers; rows with nulls are
    left out.
    """
    pairs = edges.select("a", "b").dropna()
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = (
            labels.join(near, F.col("node") == F.col("a"))
            .select("node", F.col("component").alias("was"), F.least("component", "near").alias("via"))
        )
        roots = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        moved = nearest.join(roots, "via").select("node", "was", F.least("via", "root").alias("component"))
        labels = stored(moved, "labels")
        if labels.filter("was <> component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
