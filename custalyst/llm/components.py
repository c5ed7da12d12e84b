"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, root for every node of ``links`` (columns a and b, of one type); equal roots are connected.

    Each round every node joins the neighbour that comes first in an order
    drawn anew for that round, and links between joined nodes disappear.
    About half of the nodes that still have links go each time, whatever the
    shape of the graph, so the number of rounds grows with the logarithm of
    its size.  Nodes without links are not in the result.
    """
    current = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    levels = []
    while not current.isEmpty():
        both = current.union(current.select("b", "a"))
        order = F.struct(F.xxhash64("b", F.lit(len(levels))).alias("place"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(len(levels))).alias("place"), F.col("a").alias("node"))
        joined = stored(
            both.groupBy("a").agg(F.min(order).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", own)["node"].alias("root")), "joined")
        levels.append(joined)
        current = stored(
            current.join(joined.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    if not levels:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = levels.pop()
    while levels:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("final"))
        labels = stored(levels.pop().join(later, "root", "left")
                        .select("node", F.coalesce("final", "root").alias("root")), "labels")
    return labels
