"""Connected components of a table of links, by alternating star contractions.

Each round links every node to the smallest node it can see, first among larger
neighbours and then among smaller ones, until all links point at the smallest
node of their component.  Links stay a distributed table throughout, and the
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links``.

    The first two columns of ``links`` are the ends; direction, repeats and loops do
    not matter, and rows with a null end are ignored.  Nodes without links have no row.
    """
    links = links.select(*(F.col(c).alias(n) for c, n in zip(links.columns[:2], "uv", strict=True)))
    links = links.where("u is not null and v is not null and u != v")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = written(small.select("e.u", "e.v").where("u != v").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
