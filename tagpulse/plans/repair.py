"""Rejected feed lines whose fault has one obvious repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions import ASCII_WHITESPACE, split_tag_field, strip_ascii_whitespace
from tagpulse.operators import parse
from tagpulse.session import cut_lineage, job_folder
from tagpulse.sources import feeds, tables

_S = f"{ASCII_WHITESPACE}*"
#: A day, white space, and the first digit of a time; white space may also stand within the day.
_DAY_THEN_TIME = f"^((?:{_S}[0-9]){{4}}{_S}-(?:{_S}[0-9]){{2}}{_S}-(?:{_S}[0-9]){{2}}){ASCII_WHITESPACE}+(?=[0-9])"
_NO_BREAK_SPACE = "\u00a0"

REPAIRED_SCHEMA = (
    "seq BIGINT, arrival_ts TIMESTAMP, id STRING, creation_date TIMESTAMP, closed_date TIMESTAMP, deletion_date TIMESTAMP, "
    "score INT, user_id INT, answer_count INT, tags ARRAY<STRING>, reject_reason STRING, repairs ARRAY<STRING>"
)
_QUARANTINE_SCHEMA = "seq BIGINT, value STRING, reject_reason STRING"


def _field(i: int) -> Column:
    return F.get("_fields", i)


def _blank(field: Column) -> Column:
    return strip_ascii_whitespace(field) == ""


def _repaired_text() -> Column:
    """The line of ``_fields`` with all repairs made."""
    day_and_time = lambda f: F.regexp_replace(f, _DAY_THEN_TIME, "$1T")
    optional_date = lambda f: F.when(_blank(f), F.lit("NA")).otherwise(day_and_time(f))
    number = lambda f: F.replace(f, F.lit(_NO_BREAK_SPACE), F.lit(""))
    named = F.array_join(F.filter(split_tag_field(_field(7)), lambda t: t != ""), "|")
    return F.concat_ws(
        ",", _field(0), day_and_time(_field(1)), optional_date(_field(2)), optional_date(_field(3)),
        *[number(_field(i)) for i in (4, 5, 6)],
        F.when(named == "", F.lit("|")).otherwise(named),  # a lone separator is an empty list
    )


def _needed_repairs() -> Column:
    """Names of the repairs without which a line stays invalid, given that all together make it valid.

    They work on different fields, so each is needed exactly where its field is wrong as it stands.
    """
    wrong_date = F.col("creation_date").isNull()
    for i, name in ((2, "closed_date"), (3, "deletion_date")):
        wrong_date |= F.col(name).isNull() & ~strip_ascii_whitespace(_field(i)).isin("NA", "")
    needed = {
        "date_separator": wrong_date,
        "empty_date": _blank(_field(2)) | _blank(_field(3)),
        "no_break_space": F.col("score").isNull() | F.col("user_id").isNull() | F.col("answer_count").isNull(),
        "empty_tag": F.array_contains("tags", ""),
    }
    return F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in needed.items()]))


def repair_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired questions, lines that stay rejected) of raw feed lines.

    Four faults are repaired: white space in place of the T between day and time,
    a blank closed or deletion date, no-break spaces in numbers, and empty tags.
    Rejects are parsed again with all four repairs; nothing else is guessed.
    """
    rejects = parse.with_fields(parse.classify_lines(lines).where("reject_reason is not null"))
    tried = rejects.select(
        "seq", "arrival_ts", F.col("value").alias("original"), F.col("reject_reason").alias("reason"), _needed_repairs().alias("repairs"),
        F.when(F.size("_fields") >= 8, _repaired_text()).otherwise(F.col("value")).alias("value"),
    )
    again = cut_lineage(parse.classify_lines(tried, keep=("seq", "arrival_ts", "original", "reason", "repairs")))
    good = parse.valid_questions(again, ("seq", "arrival_ts", "reason", "repairs")).withColumnRenamed("reason", "reject_reason")
    left = again.where("reject_reason is not null").select("seq", F.col("original").alias("value"), F.col("reason").alias("reject_reason"))
    return good.select(*T.StructType.fromDDL(REPAIRED_SCHEMA).fieldNames()), left


def run_reject_repair(spark: SparkSession, lines: DataFrame, questions_root: str, quarantine_root: str) -> DataFrame:
    """Add the repaired questions of ``lines`` to one table and the other rejects to another, each line once."""
    written = []
    for rows, root, schema in zip(repair_rejects(lines), (questions_root, quarantine_root), (REPAIRED_SCHEMA, _QUARANTINE_SCHEMA)):
        table = tables.BucketedTable(spark, root, T.StructType.fromDDL(schema), ["seq"])
        written.append(table.add(rows, lambda stored, batch: tables.rows_not_stored(stored, batch, ["seq"])))
    return written[0]


def reject_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions of the feed's rejected lines that could be repaired, with the reason of the reject and the repairs."""
    root = job_folder(spark, "reject_repair")
    return run_reject_repair(spark, feeds.question_lines(spark, source_dir), f"{root}/questions", f"{root}/quarantine")
