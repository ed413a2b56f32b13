"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node it is connected to.

    ``links`` has the columns a and b of one orderable type; loops, repeats and
    nulls do no harm. Each round points every node's larger, then its smaller
    neighbours at the smallest node in reach, until every component is a star
    around its root. The number of rounds grows with the logarithm of the
    longest path. Links stay distributed; only their count and checksum reach
    the driver, which uses them to see that a round changed nothing.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter("a > b").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        now = saved(large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .filter("a > b").union(lowest).distinct())
