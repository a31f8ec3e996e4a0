"""Distinct askers of any period, from one stored sketch for each tag and month.

A sketch tells how many distinct users it was given, within a few hundredths, and
sketches merge.  So quarters, years and all tags together need no further look at
the feed, and a later batch changes the sketches of its own tags and months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.plans import feed
from tagpulse.session import job_folder
from tagpulse.sources import tables

#: 2^12 registers: a standard error of 1.6 %, and at most 4 KB for a tag and month.
LOG_REGISTERS = 12
_SCHEMA = "tag STRING, creation_month STRING, users BINARY"


def user_sketches(spark: SparkSession, root: str) -> tables.BucketedTable:
    return tables.BucketedTable(spark, root, T.StructType.fromDDL(_SCHEMA), ["tag", "creation_month"])


def add_users(sketches: tables.BucketedTable, tag_rows: DataFrame) -> DataFrame:
    """Add the users of tag rows to the stored sketches; rows added before change nothing."""
    batch = tag_rows.groupBy("tag", "creation_month").agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users"))
    merged = lambda stored, new: stored.unionByName(new).groupBy("tag", "creation_month").agg(F.hll_union_agg("users").alias("users"))
    return sketches.replace(batch, merged)


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct users by month, quarter and year: of each tag, and of all tags where ``tag`` is null."""
    year, month = F.substring("creation_month", 1, 4), F.substring("creation_month", 5, 2).cast("int")
    quarter = F.concat(year, F.lit("Q"), F.ceil(month / 3).cast("string"))
    names = {"month": F.col("creation_month"), "quarter": quarter, "year": year}
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), value.alias("period")) for kind, value in names.items()])
    of_all = sketches.groupBy("creation_month").agg(F.hll_union_agg("users").alias("users")).withColumn("tag", F.lit(None).cast("string"))
    rows = sketches.unionByName(of_all).select("tag", F.inline(periods), "users")
    estimate = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(1)).cast("long")
    return rows.groupBy("tag", "period_type", "period").agg(estimate.alias("unique_users"))


def tag_period_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many distinct users asked in each month, quarter and year, by tag and in all."""
    sketches = user_sketches(spark, f"{job_folder(spark, 'tag_period_users')}/sketches")
    return users_by_period(add_users(sketches, feed.tag_rows(spark, source_dir)))
