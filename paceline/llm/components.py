"""Connected components of a large graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import staged


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them: the larger ones, or the smaller ones and the node."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if larger:
        moved = moved.where("b > a")
    else:
        moved = moved.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Union the two ends of every link: (node, root), root the least node that links reach.

    links has integer columns a and b. Nodes without links to others do not appear.
    Large and small stars alternate until every node hangs on its root; the number of
    rounds grows with the logarithm of the longest path. Each round works on links
    written in the round before, and only a count and a checksum reach the driver.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = staged(ordered, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = now
        links = staged(_star(_star(links, larger=True), larger=False), "links")
