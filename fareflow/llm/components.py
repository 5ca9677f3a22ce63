"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import materialize


def _neighbours(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them.

    ``large`` moves the neighbours above the node, otherwise the node itself and
    those below it. Both keep all components as they are.
    """
    if large:
        pairs = _neighbours(links)
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    if large:
        moved = pairs.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = (
            pairs.join(least, "a")
            .select(F.col("b").alias("a"), F.col("_least").alias("b"))
            .unionByName(least.select("a", F.col("_least").alias("b")))
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked to, directly or through others.

    ``links`` has two columns ``a`` and ``b`` of numbers. Alternates large and
    small stars until nothing changes, in about as many rounds as the logarithm
    of the longest chain; each round is stored, so that a lost executor costs
    one round at most. Nodes without a link to another node have no row.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = materialize(_star(_star(links, large=True), large=False), "links")
