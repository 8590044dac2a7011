"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The ``component`` (smallest reachable node) of every ``node`` in ``links`` (a, b).

    Each pass hooks nodes to the smallest neighbour, first among larger and then among smaller
    neighbours, until every node points at its component. The number of passes grows with the
    logarithm of the longest path, and a node with many links is never gathered in one place.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        # bit_xor alone could miss a change that cancels out, so the number of links counts too.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hooked = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(hooked.union(smallest.select("a", "m")).distinct())
