"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``.

    In turns, every node hands its larger neighbours and then its smaller ones
    to the smallest node it knows, until each component is a star around its
    smallest node. Links are kept in the shared folder between turns.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        first = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(first, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(first.select("a", F.col("least").alias("b"))).distinct())
        links = stored(small, "links")
        # A star stays as it is, so equal sums and counts mean that all are stars.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
