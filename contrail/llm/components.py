"""Connected components of a graph given as a DataFrame of links.

Alternates two steps that replace links by links to smaller neighbours, until
every node is linked to the smallest of its component. The number of passes
grows with the logarithm of the number of nodes. Links are written to the shared checkpoint folder after each
pass; nothing but a count and a checksum comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node that are larger (or not larger) than it to the smallest of them and itself."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("node"))
    moved = joined.filter("b > a").select("b", "m") if larger else joined.select("b", "m").union(least.select("node", "m"))
    return moved.toDF("a", "b").filter("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link to another; NULL ends are no links."""
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
