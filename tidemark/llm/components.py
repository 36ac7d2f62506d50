"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import sized, stored_links


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a, b``); a component is its smallest node.

    Each step hangs the neighbours of every node on the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left. Steps grow with the logarithm of
    the longest chain. Minima are combined before the shuffle, so a node may have any number of
    links. Loops and links with a null are ignored; a component's smallest node has a row too.
    """
    links = stored_links(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = stored_links(both.groupBy("node").agg(F.min("to").alias("least")).select(
            "node", F.least("node", "least").alias("least")))
        large = both.where("to > node").join(sized(least), "node").select(
            F.col("to").alias("node"), F.col("least").alias("to"))
        least = stored_links(large.groupBy("node").agg(F.min("to").alias("least")))
        small = large.join(sized(least), "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("least").alias("to"))
        links = stored_links(small.distinct())
    return links.select("node", F.col("to").alias("component")).unionByName(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
