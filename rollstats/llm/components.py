"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialise


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    With ``both_ways`` every neighbour larger than the node is linked anew
    (the large star), otherwise the node and its smaller neighbours (the small
    star).  Neither changes what is connected.
    """
    near = links
    if both_ways:
        near = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = near.groupBy("node").agg(F.min("parent").alias("least"))
    joined = near.join(least, "node")
    if both_ways:
        out = joined.where("parent > node").select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
    else:
        out = joined.select(F.col("parent").alias("node"), F.col("least").alias("parent")).union(
            least.select("node", F.col("least").alias("parent"))
        )
    return out.where("node > parent").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, parent``: each linked node and the smallest node it can reach.

    ``links`` has two long columns, ``node`` and ``parent``, with ``node >
    parent``; the smallest node of a component has no row in the result.
    Stars are drawn towards smaller nodes until nothing changes; each round is
    written to the shared folder, so that no plan grows and a lost executor
    costs one round at most.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()

    links = materialise(links.distinct(), "links")
    before = state(links)
    while True:
        links = materialise(_to_smallest(_to_smallest(links, True), False), "links")
        now = state(links)
        if now == before:
            return links
        before = now
