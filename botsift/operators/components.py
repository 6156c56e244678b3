"""Connected components of a graph of links, as alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.session import write_parquet


def _all_stars(pairs: DataFrame) -> bool:
    """Whether each ``a`` has one ``b``, and no ``b`` is an ``a``."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(2).alias("n")).union(pairs.select("b", F.lit(1)).distinct())
    return ends.groupBy("node").agg(F.sum("n").alias("n")).where("n > 2").isEmpty()


def connected_components(links: DataFrame, stage_dir: str) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its least node.

    Each step groups by node with partial aggregation, and never gathers a node's neighbours.
    The number of steps grows with the logarithm of the longest chain. Each step's links are
    written to ``stage_dir``, so that a lost executor does not bring back earlier steps.
    No links give no rows; links of a node to itself and repeated links change nothing.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs, step = write_parquet(pairs.distinct(), f"{stage_dir}/step=0"), 0
    while not _all_stars(pairs):
        # Large star: every larger neighbour of a node is tied to the node's least neighbour.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: a node and its smaller neighbours are tied to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        pairs = write_parquet(small.union(least).where("a <> b").distinct(), f"{stage_dir}/step={step}")
    roots = pairs.select("b").distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
