"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component: node, root.

    ``links`` has a and b (longs, a != b).  Works by alternating star contractions: every
    node's larger neighbours, then its smaller ones, are linked to the smallest node it
    knows, until each component is one star.  A step is two aggregations and joins over
    the links that are left; no component is gathered in one place.
    """
    stars = written(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).where("a <> b").distinct())
        stars = written(small, "links")
        now = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(stars.select("b", "b").distinct()))
        before = now
