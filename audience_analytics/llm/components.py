"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of (a, b) edges can reach, as ``node`` and ``component``.

    Every round takes the smallest label among the neighbours and then the label of that
    label, so long chains shorten by half. Minima are taken per task before any shuffle, and
    each round's labels are written to shared storage. Rows with a null end are left out, and so
    are nodes whose only edge is to themselves. The smaller neighbours of one node are held in
    one row, so edges should lead from few small nodes to many large ones, not the other way.
    """
    whole = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    # Each node keeps one edge, to its smallest neighbour below it, which takes over the others.
    # Nodes mostly share their neighbours, so far fewer distinct edges are left.
    ends = whole.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    below = ends.groupBy("high").agg(F.collect_set("low").alias("lows"))
    least = F.array_min("lows")
    handed_over = F.transform("lows", lambda low: F.struct(least.alias("a"), low.alias("b")))
    fewer = below.select(F.explode(F.array_append(handed_over, F.struct(least.alias("a"), F.col("high").alias("b")))).alias("edge"))
    # Both directions come from one evaluation of the edges: a second one may give other edges.
    ends = F.explode(F.array(F.col("edge"), F.struct(F.col("edge.b").alias("a"), F.col("edge.a").alias("b"))))
    both = stored(fewer.where("edge.a <> edge.b").select(ends.alias("edge")).select("edge.a", "edge.b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        labels = stored(
            lower.join(onward, F.col("component") == F.col("via")).select(
                "node", F.least("component", "onward").alias("component"), "before"
            ),
            "labels",
        )
        if labels.where("component < before").isEmpty():
            return labels.select("node", "component")
