"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import written


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the lowest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``): the lowest node reachable.

    Each pass links every node to the lowest neighbour it knows, first upwards, then downwards,
    until each component is a star around its lowest node. The number of passes grows with the
    logarithm of the longest chain. Links of a node to itself and repeated links are allowed.
    """
    down = written(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lower = _lowest(up)
        folded = up.join(lower, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = written(spark, folded.unionByName(lower.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
