"""Roots, depths and sizes in a forest given by the parent of each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import cut_lineage


def ancestry(nodes: DataFrame, node: str, parent: str = "parent") -> DataFrame:
    """``nodes`` with its ``root``, its ``depth`` below it and the number of nodes ``below`` it.

    Parents must be nodes themselves, without cycles.  Every pass doubles the
    steps that a node looks up, so a chain of a thousand takes ten passes, and
    each pass moves one row per node: paths are never written out.
    """
    up, one = F.col(parent), F.lit(1)
    state = cut_lineage(nodes.select(
        F.col(node).alias("node"), up.alias("up"), F.coalesce(up, node).alias("root"),
        F.when(up.isNotNull(), one).otherwise(0).alias("depth"), one.cast("long").alias("size"),
    ))
    while not state.where("up is not null").isEmpty():
        above = state.select(F.col("node").alias("up"), F.struct("up", "root", "depth").alias("above"))
        reached = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("size").alias("more"))
        state = cut_lineage(state.join(above, "up", "left").join(reached, "node", "left").select(
            "node", F.col("above.up").alias("up"), F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
        ))
    found = state.select(F.col("node").alias(node), "root", "depth", (F.col("size") - 1).alias("below"))
    return nodes.join(found, node)
