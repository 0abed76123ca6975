"""Connected components of graphs that don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of links, which has the columns a and b (long).

    Each round every node joins the least of its neighbours and itself, by id at first and then in
    an order drawn anew, and links between joined nodes go. A round leaves three quarters of the
    nodes or fewer on average, so their number falls fast, also on long chains.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    labels = None
    turn = 0
    while True:
        rank = lambda c: F.struct((F.lit(0) if turn == 0 else F.xxhash64(F.lit(turn), c)).cast("long").alias("r"), F.col(c).alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("least"))
        joins = stored(joins.select("node", F.least("least", rank("node"))["to"].alias("to")), "joined-nodes")
        if labels is None:
            labels = joins.withColumnRenamed("to", "component")
        else:
            labels = labels.join(joins, F.col("component") == joins["node"], "left").select(labels["node"], F.coalesce("to", "component").alias("component"))
        links = links.join(joins.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(joins.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        links = stored(links.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links-left")
        if links.isEmpty():
            return labels
        labels = stored(labels, "node-labels")
        turn += 1
