"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def _least_neighbour(links: DataFrame, node: str, other: str) -> DataFrame:
    """The least of each node and its neighbours; written, so that the join
    that follows has two plain shuffled sides and a hub's links can be split."""
    least = links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))
    return written(least.select("node", F.least("node", "least").alias("least")), "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both, "a", "b")
    return (both.where("b > a").join(least, both.a == least.node)
            .select(F.col("least").alias("a"), "b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _least_neighbour(links, "b", "a")
    moved = links.join(least, links.b == least.node).where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(least.select(F.col("least").alias("a"), F.col("node").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; root is the least node of its component.

    ``links`` has two bigint columns a and b; direction, repeats and self-links
    do not matter.  Rounds end when the links no longer change, which takes a
    number of rounds logarithmic in the longest chain.
    """
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    before, mark = None, _mark(links)
    while mark != before:
        links = written(_small_star(written(_large_star(links), "links")), "links")
        before, mark = mark, _mark(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
