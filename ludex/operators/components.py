"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component for the links (a, b): the smallest id that each node reaches.

    Nodes without links have no row. Every round points each node's neighbours at the smallest
    of them, first the larger neighbours and then the smaller ones, until nothing changes. The
    smallest neighbours are written before they are joined, so that the join can split at a node
    with very many neighbours, as the root of a large component is.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    stars, before = saved(ends.distinct()), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before:
            return stars
        before = now
        both = stars.select(F.col("node").alias("u"), F.col("component").alias("v")).union(stars.select("component", "node"))
        lowest = saved(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), "low")
        least = large.groupBy("node").agg(F.min("low").alias("component"))
        small = large.join(least, "node").where("low > component").select(F.col("low").alias("node"), "component")
        stars = saved(least.union(small).distinct())
