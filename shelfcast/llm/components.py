"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a join and a grouped minimum, so neither links nor components are ever held
by one task or by the driver. The table written after each round cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import staged



def _hang_on_minimum(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` to the smallest node around ``u``."""
    return (links.join(nodes, "u").where(F.col("v") != F.col("low"))
            .select(F.greatest("v", "low").alias("u"), F.least("v", "low").alias("v")))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, root)`` for every node that has a link to another node; ``root`` is the
    smallest node reachable from it. Self links and links with a null end are ignored."""
    stars = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lows = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = _hang_on_minimum(both.where(F.col("v") > F.col("u")), lows).distinct()
        lows = large.groupBy("u").agg(F.min("v").alias("low"))
        small = _hang_on_minimum(large, lows).unionByName(lows.withColumnRenamed("low", "v")).distinct()
        stars = staged(small, "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = now
