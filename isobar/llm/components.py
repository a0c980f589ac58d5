"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.documents import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (columns ``a``, ``b``).

    Each pass hands every node the smallest label among its neighbours, then
    the label of that label, so long chains shorten by half.  A node with very
    many neighbours costs one pre-aggregated minimum, never one large group.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                     "labels")
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offered")))
        nearer = labels.join(offered, "node").select("node", F.least("component", "offered").alias("via"),
                                                     F.col("component").alias("before"))
        # A label is a node itself; follow it once.
        ahead = labels.select(F.col("node").alias("via"), F.col("component").alias("ahead"))
        moved = written(nearer.join(ahead, "via", "left").select(
            "node", F.least("via", F.coalesce("ahead", "via")).alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != before").limit(1).count() == 0:
            return labels
