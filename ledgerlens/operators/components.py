"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each linked node but
    the roots themselves.  ``links`` has two columns of nodes, numbers or text.

    Alternates two steps until the links no longer change: every node links its
    larger neighbours to its smallest one, then its smaller neighbours too.  Paths
    halve in each turn.  The links of a node are joined with its smallest neighbour,
    never gathered; as both sides are stored, adaptive execution can split a node
    with very many links.
    """
    a, b = links.columns
    links = pinned(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node != root").distinct())
    seen = None
    while True:
        both = links.union(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        low = pinned(low.select("node", F.least("node", "low").alias("low")))
        larger = both.join(low, "node").where("root > node") \
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = pinned(larger.distinct())

        low = pinned(larger.groupBy("node").agg(F.min("root").alias("low")))
        smaller = larger.join(low, "node").where("root != low").select("root", "low")
        links = pinned(low.union(smaller).toDF("node", "root").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            return links
        seen = now
