"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, one row per node that has an edge.  Every round takes the
    smallest label among a node's neighbours and then follows that label one
    step, so long chains close in about log2(length) rounds.  Labels only ever
    fall; the rounds end when their sum stays the same, and that sum is all
    that reaches the driver program.  A node with very many neighbours is safe:
    its edges are joined (skewed partitions split) and minima combine before
    the shuffle.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("component")), "labels")
    total = _sum(labels)
    while total is not None:
        onward = (labels.alias("x").join(labels.alias("y"), F.col("x.component") == F.col("y.node"))
                  .select(F.col("x.node").alias("node"), F.col("y.component").alias("component")))
        heard = both.join(onward, both.a == onward.node).select(F.col("b").alias("node"), "component")
        labels = stored(onward.union(heard).groupBy("node").agg(F.min("component").alias("component")), "labels")
        before, total = total, _sum(labels)
        if total == before:
            break
    return labels


def _sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
