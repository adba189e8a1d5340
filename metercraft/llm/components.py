"""Connected components of a graph that is too large for one machine.

Large-star and small-star steps alternate: each joins a node's neighbours to
the smallest node it knows, until every component is a star around its
smallest node. The steps only move pairs of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metercraft.llm.store import stored


def linked_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Join neighbours of each node to the smallest of them and the node itself.

    ``links`` has a > b. With ``both_ways``, the neighbours larger than the node
    are joined (large-star), else the smaller ones and the node (small-star).
    """
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    joined = ends.where("near > node") if both_ways else ends
    out = joined.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        out = out.union(least.select("node", "least"))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links (a, b) but the smallest of a component, which names it."""
    pairs = links.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
    pairs = stored(pairs.where("a != b").distinct(), "links")
    state = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(found)
        pairs = stored(linked_to_least(linked_to_least(pairs, True), False), "links")
