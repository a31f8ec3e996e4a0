"""Jobs over the typed question archive: derived columns, tag rows and the
per-tag monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import close_duration_ms, month_key, month_label, tag_initial as initial_of
from tagpulse.functions import whole_days as days_of
from tagpulse.functions import year_label
from tagpulse.operators import measures, tags
from tagpulse.plans.feed import MONTH_NAMES_SQL, TAG_MONTH_MEASURES_SQL
from tagpulse.sources import feeds


def archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.question_archive(spark, source_dir)


def archive_tag_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return tags.explode_tags(archive(spark, source_dir), carry=("id", "creation_date"))


def tag_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every archive tag occurrence with its first character."""
    a = archive(spark, source_dir)
    return a.select("id", F.posexplode("tags").alias("tag_pos", "tag")).select(
        "id", F.col("tag_pos").cast("int"), "tag", initial_of("tag").alias("tag_initial")
    )


def month_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``yyyyMM`` creation month of every archive row."""
    a = archive(spark, source_dir)
    return a.select("id", "creation_date", month_key("creation_date").alias("creation_month"))


def month_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year and English month name of each distinct archive creation month."""
    months = archive(spark, source_dir).select(
        month_key("creation_date").alias("creation_month")
    ).distinct()
    return months.select(
        "creation_month",
        year_label("creation_month").alias("year"),
        month_label("creation_month").alias("month"),
    )


def close_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed flag and milliseconds to close of every archive row."""
    a = archive(spark, source_dir)
    return a.select(
        "id",
        F.col("closed_date").isNotNull().alias("closed"),
        close_duration_ms("creation_date", "closed_date").alias("time_to_close_ms"),
    )


def whole_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milliseconds and whole days to close of every closed archive row."""
    a = archive(spark, source_dir).where(F.col("closed_date").isNotNull())
    ms = close_duration_ms("creation_date", "closed_date")
    return a.select("id", ms.alias("time_to_close_ms")).withColumn(
        "days", days_of("time_to_close_ms")
    )


def archive_explode_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tag occurrence of each archive row."""
    return archive_tag_rows(spark, source_dir).select(
        "id", "creation_date", "tag_pos", "tag_initial", "tag", "creation_month",
        "time_to_close_ms", "closed", "score", "user_id", "answer_count",
    )


def archive_tag_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column report over the archive."""
    return measures.report_from_tag_rows(archive_tag_rows(spark, source_dir))


# -- expected results as DuckDB SQL, used by the tests ----------------------

ARCHIVE_TAG_ROWS_SQL = """
SELECT id, creation_date, tag_pos::INT AS tag_pos, substr(tag, 1, 1) AS tag_initial, tag,
       strftime(creation_date, '%Y%m') AS creation_month,
       coalesce(epoch_ms(closed_date) - epoch_ms(creation_date), 0)::BIGINT AS time_to_close_ms,
       closed_date IS NOT NULL AS closed, score, user_id, answer_count
FROM (SELECT *, unnest(tags) AS tag, unnest(range(len(tags))) AS tag_pos FROM question_archive)"""

ARCHIVE_EXPLODE_TAGS_SQL = ARCHIVE_TAG_ROWS_SQL

ARCHIVE_TAG_MONTH_TOTALS_SQL = f"""WITH tag_rows AS ({ARCHIVE_TAG_ROWS_SQL}),
stats AS (SELECT tag, creation_month, {TAG_MONTH_MEASURES_SQL} FROM tag_rows GROUP BY tag, creation_month)
SELECT tag, {MONTH_NAMES_SQL} AS month, substr(creation_month, 1, 4) AS year,
       questions, closed_questions, (total_time_closing_ms // 86400000)::BIGINT AS total_time_closing,
       total_score, unique_users, answer_count FROM stats"""

MONTH_KEY_SQL = "SELECT id, creation_date, strftime(creation_date, '%Y%m') AS creation_month FROM question_archive"

MONTH_LABEL_SQL = f"""SELECT creation_month, substr(creation_month, 1, 4) AS year, {MONTH_NAMES_SQL} AS month
FROM (SELECT DISTINCT strftime(creation_date, '%Y%m') AS creation_month FROM question_archive)"""

CLOSE_DURATION_SQL = """SELECT id, closed_date IS NOT NULL AS closed,
  coalesce(epoch_ms(closed_date) - epoch_ms(creation_date), 0)::BIGINT AS time_to_close_ms FROM question_archive"""

WHOLE_DAYS_SQL = f"""SELECT id, time_to_close_ms, trunc(time_to_close_ms / 86400000)::BIGINT AS days FROM ({CLOSE_DURATION_SQL}) WHERE closed"""
