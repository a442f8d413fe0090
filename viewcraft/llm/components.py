"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, root).

    ``links`` has two long columns; direction and repeats don't matter.  Roots
    themselves and nodes without links have no row.  Each round hangs every node
    below the smallest neighbour of its neighbours and stores the result, so
    the number of rounds grows with the logarithm of the longest path, and no
    task holds a node's links.
    """
    a, b = (F.col(c) for c in links.columns)
    links = keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links")
    before = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if digest == before or digest[0] == 0:
            return links
        before = digest
        both = links.unionAll(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        up = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        moved = up.join(least, "node").where("root <> least").select("root", "least")
        links = keep(moved.unionAll(least).toDF("node", "root").distinct(), "links")
