"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.mapped import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in (a, b): root is the smallest node that
    links lead to.

    Each round hangs every node below the smallest one near it: first a node's
    larger neighbours, then its smaller ones.  Paths shorten by about half a
    round.  Nodes with very many neighbours cost no more than their links, as
    the smallest neighbour is an aggregate.
    """

    def hung(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        next_ = both.filter("b > a") if larger else both
        moved = next_.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        if not larger:  # the node itself hangs below the smallest too
            moved = moved.union(least.select("a", F.col("root").alias("b")))
        return moved.filter("a != b").distinct()

    # every link leads from the larger node (a) to the smaller one (b)
    links = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = [F.count("*"), F.expr("bit_xor(xxhash64(a, b))")]
    before = links.agg(*digest).first()
    while before[0]:
        links = written(hung(hung(links, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False))
        now = links.agg(*digest).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
