"""Month-change panes: which tag rows are released together.

Rows of a key are taken in arrival order.  A row is *flagged* when the key's
previous row (in any hour window) has a different creation month.  Within
(key, hour window) the *pane* of a row is the number of flagged rows strictly
before it; a pane *fires* when it holds a flagged row, which is then its last.
Unfired panes are those still buffered when the hour ends.

Scale: a key (a tag initial) can hold a large share of all rows, so no window
is partitioned by the key alone.  The arrival order is cut into blocks
(:mod:`tagpulse.operators.ordered`); windows run per (key, block), and a small
table with one row per (key, block) carries the previous month and the running
flag count across block boundaries.  The big rows are shuffled once, on
(key, block), and checkpointed to the shared checkpoint folder.  The small
tables are picked from marked rows of that copy, and joined back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.measures import measure_columns
from tagpulse.operators.ordered import Blocks
from tagpulse.session import cut_lineage
from tagpulse.functions import whole_days


def _blocked(rows: DataFrame, key: list[str], order: list[str], blocks: Blocks) -> DataFrame:
    """Add each row's block, its number there and whether its month differs from the
    row before it; the first row of a (key, block) also has the last row's month."""
    r = blocks.assign(rows, order[0], "_blk")
    w = Window.partitionBy(*key, "_blk").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("creation_month").over(w)
    return r.withColumn("_flag_in", F.coalesce(prev != F.col("creation_month"), F.lit(False))) \
        .withColumn("_rn", F.row_number().over(w)) \
        .withColumn("_last_m", F.when(F.col("_rn") == 1, F.last("creation_month").over(whole)))


def _block_edges(r: DataFrame, key: list[str], extra=(), last: DataFrame | None = None) -> DataFrame:
    """One row per (key, block): whether its first row is flagged by the
    previous non-empty block of the key, or by its ``last`` month before all blocks."""
    s = r.where("_rn = 1").select(
        *key, "_blk", F.col("creation_month").alias("_first_m"), "_last_m", *[F.col(c).alias(f"_first{c}") for c in extra]
    )
    # One row per (key, block): a small table, ordered along the feed.
    s = s.withColumn("_prev_m", F.lag("_last_m").over(Window.partitionBy(*key).orderBy("_blk")))
    if last is not None:
        s = s.join(last.select(*key, F.col("creation_month").alias("_before_m")), key, "left") \
            .withColumn("_prev_m", F.coalesce("_prev_m", "_before_m")).drop("_before_m")
    return s.withColumn("_first_flag", F.coalesce(F.col("_prev_m") != F.col("_first_m"), F.lit(False))) \
        .drop("_first_m", "_last_m", "_prev_m")


def month_change_flags(rows: DataFrame, key: list[str], order: list[str], blocks: Blocks) -> DataFrame:
    """Add ``month_changed`` to each row (see the module docstring)."""
    r = cut_lineage(_blocked(rows, key, order, blocks))
    edges = _block_edges(r, key)
    j = r.join(edges, [*key, "_blk"])
    flag = F.col("_flag_in") | ((F.col("_rn") == 1) & F.col("_first_flag"))
    return j.withColumn("month_changed", flag).drop("_blk", "_flag_in", "_rn", "_last_m", "_first_flag")


def assign_panes(
    rows: DataFrame, key: list[str], order: list[str], time_col: str, blocks: Blocks,
    last: DataFrame | None = None, flagged: DataFrame | None = None,
) -> DataFrame:
    """Replace the order and time of each row by ``window_start``, ``month_changed``, ``pane`` and ``fired``.

    Where ``rows`` go on from earlier ones, ``last`` holds the last
    ``creation_month`` of each key, and ``flagged`` the number of rows flagged so
    far in each (key, ``window_start``) as ``flags``.
    """
    unneeded = {*order, time_col} - {*key}
    rows = rows.withColumn("_ws", F.date_trunc("hour", time_col))
    r = _blocked(rows, key, order, blocks)
    in_hour = Window.partitionBy(*key, "_blk", "_ws").orderBy(*order)
    before = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_cum_in", F.coalesce(F.sum(F.col("_flag_in").cast("long")).over(before), F.lit(0))) \
        .withColumn("_ends", F.lead(F.lit(True)).over(in_hour).isNull())
    # The blocked rows feed two small tables and the join back: write them once
    # to the checkpoint folder instead of reading and parsing the input again.
    r = cut_lineage(r.drop(*unneeded))

    edges = _block_edges(r, key, extra=("_ws",), last=last)
    chunks = r.where("_ends").select(
        *key, "_blk", "_ws", (F.col("_cum_in") + F.col("_flag_in").cast("long")).alias("_n_in")
    ).join(edges, [*key, "_blk"])
    first_here = F.col("_first_flag") & (F.col("_ws") == F.col("_first_ws"))
    chunks = chunks.withColumn("_chunk_flags", F.col("_n_in") + first_here.cast("long"))
    in_window = Window.partitionBy(*key, "_ws").orderBy("_blk")
    chunks = chunks.select(
        *key, "_blk", "_ws", "_first_flag", "_first_ws",
        F.coalesce(
            F.sum("_chunk_flags").over(in_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"),
        F.sum("_chunk_flags").over(Window.partitionBy(*key, "_ws")).alias("_window_flags"),
    )
    if flagged is not None:
        so_far = F.coalesce("flags", F.lit(0))
        chunks = chunks.join(flagged.withColumnRenamed("window_start", "_ws"), [*key, "_ws"], "left") \
            .withColumns({"_base": F.col("_base") + so_far, "_window_flags": F.col("_window_flags") + so_far}).drop("flags")
    j = r.join(chunks, [*key, "_blk", "_ws"])
    first_row = F.col("_rn") == 1
    carried = (F.col("_first_flag") & (F.col("_ws") == F.col("_first_ws")) & ~first_row).cast("long")
    pane = F.col("_base") + F.col("_cum_in") + carried
    return j.select(
        *[c for c in rows.columns if c not in unneeded],
        (F.col("_flag_in") | (first_row & F.col("_first_flag"))).alias("month_changed"),
        pane.alias("pane"),
        (pane < F.col("_window_flags")).alias("fired"),
    ).withColumnRenamed("_ws", "window_start")


def pane_measures(panes: DataFrame, key: list[str], group_month: bool = True) -> DataFrame:
    """Report measures per (key, window_start, pane, tag, creation_month)."""
    groups = [*key, "window_start", "pane", "fired"]
    if "tag" not in key:
        groups.append("tag")
    groups.append("creation_month")
    agg = panes.groupBy(*groups).agg(*measure_columns())
    return agg.withColumn("total_time_closing", whole_days("total_time_closing_ms")).drop(
        "total_time_closing_ms"
    )
