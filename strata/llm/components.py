"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``, longs).

    Each round hangs every id's larger neighbours, then its smaller ones, on the smallest id it
    knows, until nothing moves; the number of rounds grows with the logarithm of the longest path.
    Minimums are summed up before the shuffle, so an id with very many links is no bottleneck.
    """
    now, before = stored(links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.selectExpr("a as id", "b as component").union(now.selectExpr("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "m as b").union(
            least.where("a > m").selectExpr("a", "m")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        now = stored(large.join(small, "a").selectExpr("b as a", "m as b").where("a > b")
                     .union(small.selectExpr("a", "m")).distinct(), "links")
