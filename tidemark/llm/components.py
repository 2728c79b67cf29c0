"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Relinks every node's larger neighbours to the smallest node it sees."""
    both = links.select(F.col("hi").alias("x"), F.col("lo").alias("y")).union(links.select("lo", "hi"))
    least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return (both.join(least, "x").filter("y > x and y != m")
            .select(F.col("y").alias("hi"), F.col("m").alias("lo")).distinct())


def _merge_parents(links: DataFrame) -> DataFrame:
    """Links a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = links.join(least, "hi")
    moved = joined.filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(joined.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node in ``links``; the component is its smallest node.

    Each round is two joins on the node with map-side minimums, so a node with
    very many links is a skewed join that adaptive execution can split, never
    one task's list.  Rounds grow with the logarithm of the longest chain.
    Links with a NULL end and self-links are ignored.
    """
    now = materialize(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        now = materialize(_merge_parents(_hang_on_smallest(now)), "links")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        now.select("lo", "lo").distinct())
