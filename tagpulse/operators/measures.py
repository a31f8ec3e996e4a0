"""The six report measures and the nine-column report projection.

All measures are built-in aggregates, so Spark plans a partial aggregate
before the shuffle (map-side combine) and a final one after it; the exact
distinct count is planned as a de-duplication on (group, user) first, which
keeps one hot group from holding more than its distinct users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import month_label, whole_days, year_label
from tagpulse.schemas import REPORT_COLUMNS

MEASURES = [
    "questions", "closed_questions", "total_time_closing_ms",
    "total_score", "unique_users", "answer_count",
]


def additive_columns() -> list[Column]:
    """The measures that add up across any split of the tag rows."""
    return [
        F.count(F.lit(1)).alias("questions"),
        F.count_if("closed").cast("long").alias("closed_questions"),
        F.sum("time_to_close_ms").cast("long").alias("total_time_closing_ms"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("answer_count").cast("long").alias("answer_count"),
    ]


def measure_columns(distinct_users: Column | None = None) -> list[Column]:
    """Aggregates over tag rows: questions, closed, closing ms, score,
    distinct users (exact unless ``distinct_users`` is given), answers."""
    users = distinct_users if distinct_users is not None else F.count_distinct("user_id")
    q, closed, ms, score, answers = additive_columns()
    return [q, closed, ms, score, users.cast("long").alias("unique_users"), answers]


def tag_month_stats(tag_rows: DataFrame) -> DataFrame:
    """One row per (tag, creation_month) with the six measures."""
    return tag_rows.groupBy("tag", "creation_month").agg(*measure_columns())


def report_columns() -> list[Column]:
    """The nine report columns from per-(tag, month) measures.

    Month label before year; closing time summed in milliseconds first and
    converted to whole days once, truncating toward zero.
    """
    counts = {c: F.col(c).cast("long").alias(c) for c in ("questions", "closed_questions", "total_score", "unique_users", "answer_count")}
    own = {
        "tag": F.col("tag"), "month": month_label("creation_month").alias("month"), "year": year_label("creation_month").alias("year"),
        "total_time_closing": whole_days("total_time_closing_ms").alias("total_time_closing"),
    }
    return [(own | counts)[c] for c in REPORT_COLUMNS]


def format_report(stats: DataFrame) -> DataFrame:
    """Per-(tag, month) measures as report rows."""
    return stats.select(*report_columns())


def report_from_tag_rows(tag_rows: DataFrame) -> DataFrame:
    return format_report(tag_month_stats(tag_rows))
