"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns a and b).

    Alternates two contractions until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.
    Rounds grow with the logarithm of the longest chain, and each node keeps
    its links in partial minima, so a node with very many links does no harm.
    """
    pairs = scratch.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = scratch.keep(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lowest, "a")
        small = scratch.keep(joined.select("a", F.col("m").alias("b")).unionByName(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        changed = small.exceptAll(pairs).limit(1).count() or pairs.exceptAll(small).limit(1).count()
        pairs = small
        if not changed:
            break
    members = pairs.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component")
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)
