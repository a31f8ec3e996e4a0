"""Corrections of months that a stream has released.

A question is late if a later month was seen before it, in feed order.  Its tag
rows are not dropped: they are kept with the hour in which they arrived, apart
from those that were on time.  From both follow the totals of each released month
and, for every hour with late rows, its measures before and after them.  Kept is
one row per (tag, month, user, hour), so nothing depends on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import month_key
from tagpulse.operators import measures, parse, tags
from tagpulse.operators.ordered import blocks_for, newest_before
from tagpulse.session import cut_lineage
from tagpulse.sources import tables

_ADDITIVE = [c for c in measures.MEASURES if c != "unique_users"]
_MONTH = ["tag", "creation_month"]
_SCHEMA = "tag STRING, creation_month STRING, user_id INT, arrival_hour TIMESTAMP, " + ", ".join(f"{c} BIGINT" for c in _ADDITIVE)


class MonthCorrections:
    """What a stream of feed lines has brought so far, in a table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = tables.BucketedTable(spark, root, T.StructType.fromDDL(_SCHEMA), _MONTH)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add the raw lines of a micro-batch, which follow those of the one before in seq order."""
        state = self.table.versions.meta()
        if state.get("batch_id", -1) >= batch_id:
            return
        questions = cut_lineage(parse.parse_questions(lines).withColumn("month", month_key("creation_date")))
        newest = questions.agg(F.max("month")).first()[0]
        if newest is None:
            return
        placed = newest_before(questions, "month", "seq", blocks_for(questions, "seq"), "seen", state.get("newest"))
        hour = F.when(F.col("seen") > F.col("month"), F.date_trunc("hour", "arrival_ts"))
        rows = tags.explode_tags(placed.withColumn("arrival_hour", hour), carry=("arrival_hour",))
        per_user = rows.groupBy(*_MONTH, "user_id", "arrival_hour").agg(*measures.additive_columns())
        self.table.add(per_user, lambda stored, batch: batch, {"batch_id": batch_id, "newest": max(newest, state.get("newest", ""))})

    def _by_hour(self) -> DataFrame:
        """Measures by the hour of late rows, null for rows on time; each user counts in the first one."""
        group = [*_MONTH, "user_id", "arrival_hour"]
        per_user = self.table.read().groupBy(*group).agg(*[F.sum(c).alias(c) for c in _ADDITIVE])
        first = F.row_number().over(Window.partitionBy(*_MONTH, "user_id").orderBy("arrival_hour")) == 1
        counted = per_user.withColumn("unique_users", first.cast("long"))
        return counted.groupBy(*_MONTH, "arrival_hour").agg(*[F.sum(c).alias(c) for c in measures.MEASURES])

    def released(self) -> DataFrame:
        """Totals of all months but the newest, with every correction so far."""
        newest = self.table.versions.meta().get("newest", "")
        totals = self._by_hour().where(F.col("creation_month") < newest)
        return totals.groupBy(*_MONTH).agg(*[F.sum(c).alias(c) for c in measures.MEASURES])

    def log(self) -> DataFrame:
        """For each tag, month and hour with late rows: the measures before (``old_``) and after them (``new_``)."""
        so_far = Window.partitionBy(*_MONTH).orderBy("arrival_hour")
        after = self._by_hour().withColumns({f"new_{c}": F.sum(c).over(so_far) for c in measures.MEASURES})
        return after.where("arrival_hour is not null").select(
            *_MONTH, "arrival_hour",
            *[(F.col(f"new_{c}") - F.col(c)).alias(f"old_{c}") for c in measures.MEASURES], *[f"new_{c}" for c in measures.MEASURES],
        )
