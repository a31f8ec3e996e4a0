"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (``a``, ``b``): columns ``node`` and ``component``, its smallest node.

    Alternates two steps until only stars are left: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Both keep the
    components and let each tree shrink to a star, in a number of steps that
    grows with the logarithm of the largest component's size.  A node's
    neighbours are never gathered: a minimum is aggregated and joined back, so
    Spark can split the rows of a node with very many links.  No links give no
    rows; repeated links and links of a node to itself change nothing.
    """
    links = cut_lineage(_ordered(links))
    while not _are_stars(links):
        links = cut_lineage(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a")
    return _ordered(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))))
