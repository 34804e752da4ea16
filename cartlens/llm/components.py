"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.common import written


def _toward_least(links: DataFrame, strictly_above: bool) -> DataFrame:
    """Point the neighbours of each node to its least neighbour (or to itself, if it is the least)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    if strictly_above:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the least node reachable) for every linked node but the least ones.

    ``links`` has two long columns, the ends of each link. Links to oneself or with a null end count
    for nothing; repeated links do no harm. Each round points neighbours to the least node around,
    first from larger to smaller nodes and then among the smaller ones, until nothing moves. That
    takes about log(n) rounds, and each round is written to the shared folder.
    """
    one, two = links.columns
    links = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), F.col(one) != F.col(two))
    links = written(links.where(links[2]).select("a", "b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.union(links.select("b", "a"))
        down = _toward_least(both, strictly_above=True)
        stars = _toward_least(down, strictly_above=False).where("a != b").distinct()
        links = written(stars, "links")
