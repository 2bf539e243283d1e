"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is named by its smallest node.

    Every round moves the links of each node to its smallest neighbour, first
    those to larger nodes and then those to smaller ones, until each component
    is a star around its smallest node.  The number of rounds grows with the
    logarithm of the longest path, and each round's links are stored, so a lost
    executor costs one round.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(high, low))").alias("x")).first()
        if mark == before or not mark["n"]:
            break
        before = mark
        both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("near")))
        centre = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("centre"))
        large = (both.filter("near > node").join(centre, "node")
                 .select(F.col("near").alias("high"), F.col("centre").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("centre"))
        moved = large.join(lowest, "high")
        small = (moved.select(F.col("low").alias("high"), F.col("centre").alias("low"))
                 .unionByName(moved.select("high", F.col("centre").alias("low"))).filter("high <> low").distinct())
        links = stored(small, "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
