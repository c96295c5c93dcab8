"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b: long) the smallest node it can reach, as (node, root).

    Each round points every node's larger neighbours, then its smaller ones, at the smallest node
    around it, so paths shrink to stars in a number of rounds that grows with the logarithm of the
    longest path. The rounds are stored, so a lost executor costs no more than the round it was in.
    """
    links, before = stored(links.where("a <> b").select("a", "b").distinct()), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(least, "a")
        pointed = small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        after = stored(pointed.union(least.select("a", F.col("root").alias("b"))).distinct())
        now = after.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", "b").distinct()
            )
        links, before = after, now
