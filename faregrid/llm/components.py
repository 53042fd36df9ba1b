"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.texts import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, as (node, smallest)."""
    return links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``links(node, other)`` that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links
    turn into stars in a number of rounds that grows with the logarithm of
    the longest path. Each round is written to ``folder``. Links with a null
    end and links of a node to itself are ignored; no links give no rows.
    """
    links = stored(links.filter("node != other").select(F.greatest("node", "other").alias("node"),
                                                        F.least("node", "other").alias("other")).distinct(),
                   folder, "links-0")
    state, turn = None, 0
    while True:
        turn += 1
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        handed = (both.join(_to_smallest(both), "node").filter("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = handed.groupBy("node").agg(F.min("other").alias("least"))
        links = (handed.join(least, "node").filter("other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(least.withColumnRenamed("least", "other")).distinct())
        links = stored(links, folder, f"links-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == state:
            return links.withColumnRenamed("other", "root")
        state = now
