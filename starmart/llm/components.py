"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it sees. The number
    of rounds grows with the logarithm of the longest path. Smallest neighbours
    are aggregates joined back, so a node with very many edges is split over
    tasks. No edges give no rows.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = stored(small, "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.unionByName(roots.select(F.col("b").alias("a"), "b")).toDF("node", "root")
