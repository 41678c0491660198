"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.frames import join_hot, staged


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour, or itself, of every node in column ``a``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _round(links: DataFrame) -> DataFrame:
    """Hang larger neighbours, then the node itself and its smaller ones, on the smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (join_hot(both.where("b > a"), _nearest(both), ["a"])
             .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
    least = _nearest(large)
    small = join_hot(large, least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``, whose columns a and b hold whole numbers.

    A component is named by its smallest node. Each round turns every neighbourhood into a star
    around its smallest node; the links are stars for good after a number of rounds that grows
    with the logarithm of the longest path. Every round is stored, so lineage stays short.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        links, state = staged(_round(links), "links"), now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
