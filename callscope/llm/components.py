"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import stored


def _hooked(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest of them; ``links`` hold (node, low) with node > low."""
    low = links.groupBy("node").agg(F.min("low").alias("least"))
    near = links.join(low, "node")
    return near.select("node", F.col("least").alias("low")).unionByName(
        near.where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    )


def _spread(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node known around it."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
    return both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, root)``.

    Alternates two rewrites of the links (to the smallest neighbour of a node,
    from both sides) until nothing changes; the number of passes grows with the
    logarithm of the longest chain.  Links stay distributed, only their count
    and checksum reach the driver.  A node linked by very many others costs one
    row per link, never a list.  Nodes without links are not returned, except
    that roots are, as their own root.
    """
    links = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % (1 << 40))).first()
        if now == before:
            break
        before = now
        links = stored(_hooked(_spread(links).distinct()).distinct())
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select("node", F.col("low").alias("root")).unionByName(roots)
