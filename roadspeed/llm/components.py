"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.texts import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b`` of longs.  In turn every node passes the
    smallest node it knows to its larger and to its smaller neighbours, which
    turns any graph into stars in a few rounds, however long its chains.  Only
    sums and joins are used, so a node may have any number of links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while before != (now := _signature(links)):
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select("component", "component").distinct().toDF("node", "component"))
