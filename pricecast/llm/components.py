"""Connected components of a link table, by alternating large-star and small-star steps.

Both steps only group and join the links, so no component is ever gathered in
one place, and the number of rounds grows with the logarithm of the longest
chain. Node ids are whole numbers; a component is named after its smallest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.tables import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("u", "v")
    # Stored, so that the join below sees two plain tables and can split a hub's rows.
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "hub-minimum")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    least = stored(down.groupBy("u").agg(F.min("v").alias("m")), "hub-minimum")
    moved = down.join(least, "u").where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``(a, b)``; the component is its smallest node.

    Direction, repeats and self-links don't matter. Nodes without a link to
    another node are left out.
    """
    links = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
