"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has two bigint columns, in either order and with repeats; a link from a node to
    itself names a node without other links, and links with a null end are ignored.  Every
    pass points each node's neighbours at the smallest of them (first the larger neighbours,
    then the smaller), until all links lead straight to a component's smallest node.  A node
    with very many links is only ever aggregated or joined to one row, never gathered.
    """
    a, b = links.columns
    nodes = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    edges = nodes.where("high <> low")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        edges = (larger.join(smallest, "node")
                 .select(F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other")).alias("high"),
                         F.col("least").alias("low"))
                 .where("high <> low").distinct().checkpoint())
    return (nodes.select(F.explode(F.array("high", "low")).alias("node")).distinct()
            .join(edges.select(F.col("high").alias("node"), "low"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node is either a component's smallest or has one link, straight to it."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())
