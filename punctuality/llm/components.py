"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b): component is the
    smallest node that can be reached. Links to itself and links with a null
    end say nothing and are ignored; a table without links gives no rows.

    Each round first ties every node's larger neighbours to its smallest
    neighbour, then its smaller ones. Both steps keep the components and
    never add links, so memory stays bounded by the link table; a node with
    very many links is an aggregate per task and a skew join, not a group in
    one task. Rounds end when the links no longer change, which takes about
    the logarithm of the longest chain. Every round is checkpointed to the
    shared folder.
    """
    shared_folder(links.sparkSession)  # a local session gets its folder here
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    current = (
        links.where(F.col("a") != F.col("b"))
        .select(larger.alias("a"), smaller.alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = current.agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")
        ).first()
        if state == before or state["n"] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        both = current.union(current.select("b", "a"))
        tied = _tie_to_smallest(both)
        current = _tie_to_smallest(tied.distinct(), keep_self=True).distinct().checkpoint()


def _tie_to_smallest(pairs: DataFrame, keep_self: bool = False) -> DataFrame:
    """For pairs (a, b) ties neighbours b of a to the smallest of a and its
    neighbours. Without keep_self only larger neighbours are tied; with it,
    all neighbours (then smaller than a) and a itself."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least_b"))
    root = F.least("a", "least_b")
    # Rebalanced, so that the join exchanges this side anew: only then does
    # Spark split a node with very many links over several tasks.
    joined = pairs.join(smallest.hint("rebalance"), "a")
    if not keep_self:
        return joined.where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), root.alias("b")
        )
    ties = joined.where(F.col("b") > root).select(F.col("b").alias("a"), root.alias("b"))
    return ties.union(smallest.select("a", F.col("least_b").alias("b")))
