"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.storage import stored


def _rewired(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them.

    With ``smaller_only`` a node passes on its smaller neighbours and itself, otherwise
    its larger ones. Both keep every component connected.
    """
    if not smaller_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(lowest, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b"))
        )
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links(a, b)``; the component is its smallest node.

    Alternates two rewirings until every node points at its component's smallest one, in a
    number of passes that grows with the logarithm of the longest chain. Links with a null
    end or from a node to itself join nothing; an empty table has no components.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        links = stored(_rewired(_rewired(links, False), True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
