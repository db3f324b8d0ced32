"""Connected components of links between keys, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Move the larger (or smaller) neighbours of every node to its smallest neighbour."""
    if large:
        around = links.union(links.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = (links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", "least")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Every step is an aggregation with partial sums and a join, so a node with
    very many links is no burden on one task.  Steps grow with the logarithm of
    the longest chain.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                  "links")
    state = None
    while True:
        links = saved(_stars(_stars(links, large=True), large=False), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
