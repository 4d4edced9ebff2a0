"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of `links` (a, b), the smallest node that it is connected to, as (node, root).

    Alternates the large-star and small-star steps, which hang the neighbours of each node below the smallest of
    them, until nothing changes; that takes about as many rounds as the logarithm of the longest chain. A node with
    very many neighbours is only ever summed over or joined with one row, which Spark splits among tasks. Each
    round ends in the checkpoint folder, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links.select("a", "b")).distinct().checkpoint()
    before, after = None, _state(edges)
    while before != after:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, after = after, _state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))


def _downward(links: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", "least")).distinct()
