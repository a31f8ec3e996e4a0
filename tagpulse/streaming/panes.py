"""Month-change panes of a stream, kept hour by hour in files.

Panes are those of :mod:`tagpulse.operators.panes`, and each micro-batch goes
through the same block method, so no task holds a key.  From one micro-batch to
the next three small things are kept: the last month of each key, the number of
panes that each (key, hour) has released, and its open pane, as one row per tag,
month and user.  A row of an earlier hour goes on where that hour stopped, so the
panes are the same however the stream is cut and however its hours interleave.

A pane is released when the month changes.  One that stays open is released
unfired once a later hour has begun: for its key, or by the clock, so that a key
without further rows needs none.

The input must arrive in feed order across micro-batches (for example files
named in order, or the offsets of a topic partition); within one, in any order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import month_label, whole_days, year_label
from tagpulse.operators import measures
from tagpulse.operators.ordered import blocks_for
from tagpulse.operators.panes import assign_panes
from tagpulse.session import cut_lineage
from tagpulse.sources import tables

ADDITIVE = [c for c in measures.MEASURES if c != "unique_users"]
#: An hour with so many parts is written anew as one when it is touched.
MOST_PARTS = 20


class PaneTotals:
    """The panes under ``root``; ``key`` gives the key columns and their types."""

    def __init__(
        self, spark: SparkSession, root: str, key: dict[str, str] | None = None, order: tuple[str, ...] = ("seq", "tag_pos"),
        time_col: str = "arrival_ts", rows_per_block: int = 2_000_000,
    ):
        types = key or {"tag_initial": "STRING"}
        self.spark, self.root, self.key, self.order = spark, root, list(types), list(order)
        self.time_col, self.rows_per_block = time_col, rows_per_block
        keys = ", ".join(f"{name} {kind}" for name, kind in types.items())
        pane = f"{keys}, window_start TIMESTAMP, pane BIGINT, tag STRING, creation_month STRING"
        self.released_schema = f"{pane}, " + ", ".join(f"{c} BIGINT" for c in measures.MEASURES)
        self.open_schema = f"{pane}, user_id INT, " + ", ".join(f"{c} BIGINT" for c in ADDITIVE)
        last = T.StructType.fromDDL(f"{keys}, creation_month STRING, newest_hour TIMESTAMP")
        self.last = tables.VersionedTable(spark, f"{root}/last", last)

    def read(self, now: dt.datetime | None = None) -> DataFrame:
        """All panes released so far, as report rows with hour and pane.

        With ``now``, the open panes of hours that ended by then are released too.
        """
        state = self.last.meta()
        fired = self._read([p for parts in state.get("panes", {}).values() for p in parts], self.released_schema)
        waiting = self._read(state.get("open", {}).values(), self.open_schema).where("tag is not null")
        over = F.col("window_start") < F.col("newest_hour")
        if now is not None:
            over = over | (F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(now))
        unfired = self._measures(waiting.join(self.last.read().select(*self.key, "newest_hour"), self.key).where(over))
        both = fired.withColumn("fired", F.lit(True)).unionByName(unfired.withColumn("fired", F.lit(False)))
        return both.select(
            *self.key, "window_start", "pane", "fired", "tag",
            month_label("creation_month").alias("month"), year_label("creation_month").alias("year"),
            "questions", "closed_questions", whole_days("total_time_closing_ms").alias("total_time_closing"),
            "total_score", "unique_users", "answer_count",
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the tag rows of a micro-batch and release the panes that they end."""
        state = self.last.meta()
        if state.get("batch_id", -1) >= batch_id:
            return
        wanted = [*self.key, *self.order, self.time_col, "tag", "creation_month", "time_to_close_ms", "closed", "score", "user_id", "answer_count"]
        rows = cut_lineage(rows.select(*dict.fromkeys(wanted)))
        hours = [str(h) for (h,) in rows.select(_hour(self.time_col)).distinct().collect()]
        if not hours:
            return
        opened = self._read([state["open"][h] for h in hours if h in state.get("open", {})], self.open_schema)
        before = opened.where("tag is null").select(*self.key, "window_start", F.col("pane").alias("flags"))
        last = self.last.read()
        blocks = blocks_for(rows, self.order[0], self.rows_per_block)
        placed = cut_lineage(assign_panes(rows, self.key, self.order, self.time_col, blocks, last, before))

        window = [*self.key, "window_start"]
        flags = placed.groupBy(*window).agg(F.count_if("month_changed").alias("flags")).unionByName(before)
        flags = flags.groupBy(*window).agg(F.sum("flags").alias("flags"))
        group = [*window, "pane", "tag", "creation_month", "user_id"]
        parts = placed.groupBy(*group).agg(*measures.additive_columns()).unionByName(opened.where("tag is not null"))
        per_user = parts.groupBy(*group).agg(*[F.sum(c).alias(c) for c in ADDITIVE]).join(flags, window)
        per_user = cut_lineage(per_user.withColumn("fired", F.col("pane") < F.col("flags")).drop("flags"))

        fired = self._write(self._measures(per_user.where("fired")))
        # A row without a tag holds the number of the open pane, even while that is empty.
        numbers = flags.withColumnRenamed("flags", "pane")
        still_open = self._write(per_user.where("not fired").drop("fired").unionByName(numbers, allowMissingColumns=True))
        panes = dict(state.get("panes", {}))
        for (hour,) in per_user.where("fired").select(_hour("window_start")).distinct().collect():
            panes[str(hour)] = [*panes.get(str(hour), []), f"{fired}/hour={hour}"]
        crowded = [h for h in hours if len(panes.get(h, [])) > MOST_PARTS]
        if crowded:
            whole = self._write(self._read([p for h in crowded for p in panes[h]], self.released_schema))
            panes |= {h: [f"{whole}/hour={h}"] for h in crowded}
        position = F.struct(*self.order)
        ends = rows.groupBy(*self.key).agg(
            F.max_by("creation_month", position).alias("creation_month"), F.max(F.date_trunc("hour", self.time_col)).alias("newest_hour")
        )
        both = last.withColumn("step", F.lit(0)).unionByName(ends.withColumn("step", F.lit(1)))
        self.last.commit(
            both.groupBy(*self.key).agg(F.max_by("creation_month", "step").alias("creation_month"), F.max("newest_hour").alias("newest_hour")),
            {"batch_id": batch_id, "panes": panes, "open": state.get("open", {}) | {h: f"{still_open}/hour={h}" for h in hours}},
        )

    def _measures(self, per_user: DataFrame) -> DataFrame:
        return per_user.groupBy(*self.key, "window_start", "pane", "tag", "creation_month").agg(
            *[F.sum(c).alias(c) for c in ADDITIVE], F.count(F.lit(1)).alias("unique_users")
        )

    def _write(self, rows: DataFrame) -> str:
        """A new part, a folder for each hour; a large hour gets several tasks and files."""
        folder = f"{self.root}/parts/{uuid.uuid4().hex}"
        rows.withColumn("hour", _hour("window_start")).hint("rebalance", "hour").write.partitionBy("hour").parquet(folder)
        return folder

    def _read(self, folders, schema: str) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


def _hour(time_col: str):
    """The hour of an instant, in seconds since 1970."""
    return F.unix_seconds(F.date_trunc("hour", time_col)).alias("hour")
