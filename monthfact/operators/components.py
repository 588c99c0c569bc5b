"""Connected components of a graph given as a table of links.

Each round connects every node's larger neighbours to the smallest node next to
it, and then every node and its smaller neighbours to the smallest of them. The
links turn into stars around each component's smallest node in a number of
rounds that grows with the logarithm of the longest chain. A node with very many
links is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.sources.tables import ensure_checkpoint_dir


def _linked(links: DataFrame, node: str, other: str) -> DataFrame:
    """Every link with the smallest of its node's other ends and the node itself (`_least`)."""
    least = links.groupBy(node).agg(F.min(other).alias("_least"))
    return links.join(least, node).withColumn("_least", F.least("_least", node))


def _round(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with b < a; the result has the same form."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    outward = _linked(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    inward = _linked(outward, "a", "b")
    return (inward.select("b", F.col("_least")).where("b > _least").toDF("a", "b")
            .union(inward.select("a", F.col("_least").alias("b"))).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another one; the component is its smallest node."""
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        links = _round(links).checkpoint()
    stars = links.toDF("node", "component")
    return stars.union(stars.select(F.col("component"), "component").distinct()).distinct()
