"""The typed archive as topic messages, so that history can go through the continuous jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.session import job_folder
from tagpulse.sources import feeds, tables


def _date(name: str) -> Column:
    return F.coalesce(F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"), F.lit("NA"))


def as_messages(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, rows that no line can carry) of typed questions.

    A line has no quoting, so an id with a comma, a tag that is null, empty or has
    a comma or a pipe, and dates beyond four-digit years don't fit.  Nor does a
    question without an id.  The messages keep ``creation_date`` to be put in order.
    """
    dates = ("creation_date", "closed_date", "deletion_date")
    bad_tag = F.exists("tags", lambda t: t.isNull() | (t == "") | t.contains(",") | t.contains("|"))
    far = [F.coalesce(~F.year(d).between(1, 9999), F.lit(False)) for d in dates]
    unfit = F.coalesce(F.col("id").contains(","), F.lit(True)) | F.coalesce(bad_tag, F.lit(True))
    for one in far:
        unfit = unfit | one
    numbers = [F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in ("score", "user_id", "answer_count")]
    tags = F.when(F.size("tags") == 0, "|").otherwise(F.array_join("tags", "|"))
    line = F.concat_ws(",", "id", *map(_date, dates), *numbers, tags)
    marked = questions.withColumn("unfit", unfit)
    messages = marked.where("not unfit").select(F.encode("id", "UTF-8").alias("key"), F.encode(line, "UTF-8").alias("value"), "creation_date")
    return messages, marked.where("unfit").drop("unfit")


def run_archive_replay(questions: DataFrame, messages_root: str, quarantine_root: str) -> DataFrame:
    """Write the messages in order of creation over all files, and the rows that fit no line."""
    spark = questions.sparkSession
    messages, unfit = as_messages(questions)
    tables.VersionedTable(spark, quarantine_root).commit(unfit)
    in_order = messages.orderBy("creation_date", "key", "value").select("key", "value")
    return tables.VersionedTable(spark, messages_root).commit(in_order)


def archive_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """One topic message for each archived question."""
    root = job_folder(spark, "archive_replay")
    return run_archive_replay(feeds.question_archive(spark, source_dir), f"{root}/messages", f"{root}/quarantine")
