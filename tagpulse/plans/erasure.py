"""Erasing askers: their questions stay, as questions of an unknown user."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import clean_int
from tagpulse.session import job_folder
from tagpulse.sources import feeds, tables

#: The five fields before the user's, and the user's own.
_BEFORE_USER, _USER = "^((?:[^,]*,){5})", "[^,]*"


def _is_erased(line: Column, users: list[int]) -> Column:
    user = clean_int(F.get(F.split(line, ",", 7), 5))
    return F.coalesce(user.isin(users), F.lit(False))


def _without_user(line: Column) -> Column:
    return F.regexp_replace(line, _BEFORE_USER + _USER, "$1NA")


def _checked(users: Iterable[int]) -> list[int]:
    users = sorted(set(users))
    if 0 in users:
        raise ValueError("0 stands for an unknown user and can't be erased")
    return users


def erase_from_lines(lines: DataFrame, users: Iterable[int]) -> DataFrame:
    """``lines`` with NA for the user in each ``value`` of one of ``users``, and whether the line was ``erased``.

    The user field is read as for the report, so white space, a sign or leading
    zeros don't hide a user.  All else of a line stays as it is, valid or not.
    """
    hit = _is_erased(F.col("value"), _checked(users))
    return lines.withColumn("erased", hit).withColumn("value", F.when(F.col("erased"), _without_user(F.col("value"))).otherwise(F.col("value")))


def erase_from_messages(messages: DataFrame, users: Iterable[int]) -> DataFrame:
    """As for lines, for the binary ``value`` of messages, whose other bytes stay even where they aren't valid text."""
    text = F.decode("value", "ISO-8859-1")  # one character for each byte, there and back
    changed = F.encode(_without_user(text), "ISO-8859-1")
    return messages.withColumn("value", F.when(_is_erased(text, _checked(users)), changed).otherwise(F.col("value")))


def erase_from_archive(questions: DataFrame, users: Iterable[int]) -> DataFrame:
    """Typed questions with user 0, the unknown one, in place of ``users``."""
    return questions.withColumn("user_id", F.when(F.col("user_id").isin(_checked(users)), 0).otherwise(F.col("user_id")))


def run_erasure(
    spark: SparkSession, lines: DataFrame, messages: DataFrame, archive: DataFrame, root: str, users: Iterable[int]
) -> DataFrame:
    """Write the three sources without ``users`` as tables below ``root``, each replaced as a whole; returns the lines.

    When more users are erased from tables written before, the versions before
    hold them until the folders that ``tables.unneeded_folders`` lists are removed.
    """
    users = list(users)
    tables.VersionedTable(spark, f"{root}/topic_messages").write(erase_from_messages(messages, users))
    tables.VersionedTable(spark, f"{root}/question_archive").write(erase_from_archive(archive, users))
    return tables.VersionedTable(spark, f"{root}/question_lines").commit(erase_from_lines(lines, users))


def asker_erasure(spark: SparkSession, source_dir: str, users: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Every feed line, without the user ids that are to be erased."""
    return run_erasure(
        spark, feeds.question_lines(spark, source_dir), feeds.topic_messages(spark, source_dir),
        feeds.question_archive(spark, source_dir), job_folder(spark, "asker_erasure"), users,
    )
