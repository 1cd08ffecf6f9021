"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` (longs) to the smallest node it is connected to.

    Returns (node, root) for every node that is not its own root. Each pass points the larger
    neighbours of a node at its smallest neighbour, then does the same among its smaller neighbours;
    the number of passes grows with the logarithm of the longest chain. Only minima are gathered per
    node, so a node with very many links costs no more memory than any other.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
