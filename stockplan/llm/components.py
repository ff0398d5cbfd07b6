"""Connected components of a graph given as links between long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.texts import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point to the smallest node next to it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (both.join(smallest.hint("merge"), "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _through_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(smallest.hint("merge"), "high").where("low > root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots: the smallest node it can reach.

    ``links`` holds two columns of longs in any order; repeats and self-links are harmless
    and an empty input gives an empty result. The two star steps alternate until the links
    no longer change, after a number of passes that grows with the logarithm of the graph.
    A hub is never gathered: its neighbours are reduced by partial minima before a shuffle.
    All joins are merge joins, so that no links pass through the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    before = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(seen) == before or not seen[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = tuple(seen)
        links = stored(_through_smallest(_towards_smallest(links)), "links")
