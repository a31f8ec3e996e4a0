"""Ordered computations over a large, possibly skewed key, without putting a
key into one task.

Running values along an order (previous row, running count, running maximum)
are usually written as a window partitioned by the key.  When one key may hold
a third of all rows that window becomes one task.  Here the order column is cut
into contiguous *blocks* of about equal row counts; the window runs per
(key, block), and a small table with one row per (key, block) carries the
values across block boundaries.

Block boundaries are approximate quantiles of the order column, so blocks stay
even when the order values are unevenly spread (for example topic offsets
whose ranges differ between partitions).  Rows are placed into blocks by a
binary search over the boundaries (Spark's ``Bucketizer``), on the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blocks:
    """Boundaries cutting an order column into contiguous, ordered blocks."""

    splits: tuple[float, ...]

    @property
    def count(self) -> int:
        return max(1, len(self.splits) - 1)

    def assign(self, df: DataFrame, col: str, out: str = "_blk") -> DataFrame:
        """Add ``out``, the block number of ``col`` (0 for the first block).

        Values are compared as doubles; that mapping is monotone, so blocks
        remain contiguous ranges of the order column.
        """
        if len(self.splits) < 3:
            return df.withColumn(out, F.lit(0).cast("long"))
        tmp = f"{out}_value"
        bucketizer = Bucketizer(splits=list(self.splits), inputCol=tmp, outputCol=out, handleInvalid="keep")
        placed = bucketizer.transform(df.withColumn(tmp, F.col(col).cast("double")))
        return placed.drop(tmp).withColumn(out, F.col(out).cast("long"))


def blocks_for(df: DataFrame, order_col: str, target_rows_per_block: int = 2_000_000) -> Blocks:
    """Blocks of about ``target_rows_per_block`` rows along ``order_col``.

    One count and one approximate-percentile aggregate over the order column
    only; the driver receives one boundary per block, at most
    rows / target_rows_per_block values.
    """
    if target_rows_per_block < 1:
        raise ValueError("target_rows_per_block must be positive")
    n = df.select(order_col).count()
    k = max(1, -(-n // target_rows_per_block))
    if k == 1:
        return Blocks((float("-inf"), float("inf")))
    probs = [i / k for i in range(1, k)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 4 * k).alias("q")).first()["q"] or []
    inner = sorted({float(c) for c in cuts})
    return Blocks((float("-inf"), *inner, float("inf")))


def newest_before(df: DataFrame, value: str, order_col: str, blocks: Blocks, out: str, start: str | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` of all rows before each, or ``start`` if that is larger; null if there is none."""
    rows = blocks.assign(df, order_col, "_block")
    before = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value).over(before))
    # One row per block, ordered along the feed.
    largest = rows.groupBy("_block").agg(F.max(value).alias("_largest"))
    earlier = F.max("_largest").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.join(largest.select("_block", earlier.alias("_blocks_before")), "_block")
    return joined.withColumn(out, F.greatest("_in_block", "_blocks_before", F.lit(start).cast("string"))).drop("_block", "_in_block", "_blocks_before")
