"""Connected components of a large graph with DataFrame joins.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) hang every node below the smallest node it can reach.
Each step only aggregates a node's neighbours and joins the result back, so a hub may
have any number of edges; every step ends in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    ``edges`` has a > b. The large star links the greater neighbours, the small star
    the smaller ones and the node.
    """
    there = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    around = there.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))) if large else there
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    back = around.where("v > u") if large else there
    linked = back.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        linked = linked.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest it reaches.

    Nodes are longs. Self-links and repeated links change nothing; nodes without a link
    to another node are not returned.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(mark.alias("m")).first().m
    while before[0]:
        links = saved(_star(_star(links, large=True), large=False))
        now = links.agg(mark.alias("m")).first().m
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
