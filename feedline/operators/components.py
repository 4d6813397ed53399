"""Connected components of a link table, by alternating stars.

Every round points each node at the smallest neighbour it has seen, first for
larger and then for smaller neighbours, so trees flatten into stars in a number
of rounds that grows with the logarithm of the longest chain.  Minima combine
before each shuffle, and the links of a node with very many of them are spread
over tasks by their other end, so such a node is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import materialize

# A node with more links than this, and more than this fraction of all, is a hub; so there are at most 2,000 hubs.
HUB_LINKS = 1000


def _star(links: DataFrame, count: int, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    ``links`` holds ``count`` rows (``a``, ``b``) with ``a`` > ``b``.  With ``both_ways``, a
    node's larger neighbours move to its smallest neighbour; else the node and its
    smaller neighbours do.
    """
    around = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("l")).select("l.*") if both_ways \
        else links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    least = materialize(around.groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("links")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("_least"), "links"))
    is_hub = F.col("links") > max(HUB_LINKS, count // HUB_LINKS)
    hubs = F.broadcast(least.filter(is_hub).select(F.col("_node").alias("_hub"), F.col("_least").alias("_hub_least")))
    known = around.join(hubs, F.col("node") == F.col("_hub"), "left")
    # A hub's links know their minimum already; they go by their other end, which differs in each.
    key = F.when(F.col("_hub").isNull(), F.col("node")).otherwise(F.col("near"))
    moved = known.join(least.filter(~is_hub), key == F.col("_node"), "left").withColumn(
        "_least", F.coalesce("_hub_least", "_least"))
    if both_ways:
        pairs = moved.filter(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("_least").alias("b"))
    else:
        pairs = moved.select(F.explode(F.array(
            F.struct(F.col("near").alias("a"), F.col("_least").alias("b")),
            F.struct(F.col("node").alias("a"), F.col("_least").alias("b")))).alias("p")).select("p.*")
    return pairs.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (``node``, ``root``), the root being its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; direction,
    repeats, self-links and nulls do not matter.  Roots themselves are included.
    """
    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(links)
    while now != before:
        larger = materialize(_star(links, now[0], both_ways=True))
        links = materialize(_star(larger, now[0], both_ways=False))
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
