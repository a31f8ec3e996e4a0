"""Analytical jobs over the feed: rankings, per-tag and per-month views,
trends, latest question versions and the close-month view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions import month_key, whole_days
from tagpulse.operators import measures, tags
from tagpulse.plans import feed
from tagpulse.plans.feed import CLASSIFIED_LINES_SQL, STATS_CTE_SQL, TAG_MONTH_MEASURES_SQL

_QUESTION_COLUMNS = [
    "id", "creation_date", "closed_date", "deletion_date",
    "score", "user_id", "answer_count", "tags", "seq", "arrival_ts",
]


def top_tags_by_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k tags with most tag rows in each creation month.

    Ranks run over one row per (month, tag), already combined map-side, so a
    month's window holds its distinct tags, not its tag rows.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    counts = feed.tag_rows(spark, source_dir).groupBy("creation_month", "tag").agg(
        F.count(F.lit(1)).alias("questions")
    )
    rank = F.row_number().over(
        Window.partitionBy("creation_month").orderBy(F.desc("questions"), F.asc("tag"))
    )
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "creation_month", F.col("rank").cast("int"), "tag", "questions"
    )


def tag_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report measures per tag over all months, with its first and last month."""
    rows = feed.tag_rows(spark, source_dir)
    return rows.groupBy("tag").agg(
        F.min("creation_month").alias("first_month"),
        F.max("creation_month").alias("last_month"),
        *measures.measure_columns(),
    ).select(
        "tag", "first_month", "last_month", "questions", "closed_questions",
        "total_time_closing_ms", "total_score", "unique_users", "answer_count",
    )


def month_question_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation month, measures counting each valid line once."""
    q = feed.questions(spark, source_dir).withColumn("creation_month", month_key("creation_date"))
    return q.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id").cast("long").alias("distinct_ids"),
        F.count_if(F.col("closed_date").isNotNull()).cast("long").alias("closed_lines"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("answer_count").cast("long").alias("answer_count"),
        F.count_distinct("user_id").cast("long").alias("unique_users"),
        F.count_if(F.size("tags") == 0).cast("long").alias("untagged_lines"),
    )


def tag_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each tag's question count against its previous month with
    questions, and its share of all tag rows of the month.

    Both windows run over the aggregated (tag, month) table: one per tag
    (its months) and one per month (its tags).
    """
    stats = feed.question_count(spark, source_dir)
    by_tag = Window.partitionBy("tag").orderBy("creation_month")
    by_month = Window.partitionBy("creation_month")
    prev_month = F.lag("creation_month").over(by_tag)
    prev_questions = F.lag("questions").over(by_tag)
    return stats.select(
        "tag", "creation_month", "questions",
        prev_month.alias("prev_month"),
        prev_questions.alias("prev_questions"),
        (F.col("questions") - prev_questions).alias("change"),
        (F.col("questions") / F.sum("questions").over(by_month)).cast("double").alias("share"),
    )


def closed_by_close_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed tag rows counted under the month of closing."""
    q = feed.questions(spark, source_dir).where(F.col("closed_date").isNotNull())
    rows = tags.explode_tags(q, carry=("seq", "creation_date", "closed_date"))
    return rows.groupBy("tag", month_key("closed_date").alias("close_month")).agg(
        F.count(F.lit(1)).alias("closed_questions"),
        F.sum("time_to_close_ms").cast("long").alias("total_time_closing_ms"),
        F.count_if(F.col("closed_date") < F.col("creation_date")).cast("long").alias("closed_before_created"),
    ).withColumn("total_days", whole_days("total_time_closing_ms")).select(
        "tag", "close_month", "closed_questions", "total_time_closing_ms", "total_days",
        "closed_before_created",
    )


def latest_versions(questions: DataFrame) -> DataFrame:
    """One row per id: the question of its largest seq, and its number of lines.

    ``max_by`` is an ordinary aggregate with a partial step, so a hot id is
    combined map-side before the shuffle.
    """
    latest = F.max_by(F.struct(*_QUESTION_COLUMNS), "seq")
    return questions.groupBy("id").agg(
        latest.alias("q"), F.count(F.lit(1)).alias("versions")
    ).select(*[F.col(f"q.{c}").alias(c) for c in _QUESTION_COLUMNS], "versions")


def question_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row of every question id over the whole feed."""
    return latest_versions(feed.questions(spark, source_dir))


def tag_month_stats_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-tag monthly measures counting each question once, in its latest version."""
    latest = question_latest(spark, source_dir)
    return measures.tag_month_stats(tags.explode_tags(latest))


# -- expected results as DuckDB SQL, used by the tests ----------------------

TOP_TAGS_BY_MONTH_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
counts AS (SELECT creation_month, tag, count(*)::BIGINT AS questions FROM tag_rows GROUP BY creation_month, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY creation_month ORDER BY questions DESC, tag) AS rnk
           FROM counts)
SELECT creation_month, rnk::INT AS rank, tag, questions FROM ranked WHERE rnk <= 10"""

TAG_TOTALS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT tag, min(creation_month) AS first_month, max(creation_month) AS last_month, {TAG_MONTH_MEASURES_SQL}
FROM tag_rows GROUP BY tag"""

MONTH_QUESTION_STATS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT strftime(creation_date, '%Y%m') AS creation_month, count(*)::BIGINT AS lines,
       count(DISTINCT id)::BIGINT AS distinct_ids, count_if(closed_date IS NOT NULL)::BIGINT AS closed_lines,
       sum(score)::BIGINT AS total_score, sum(answer_count)::BIGINT AS answer_count,
       count(DISTINCT user_id)::BIGINT AS unique_users, count_if(len(tags) = 0)::BIGINT AS untagged_lines
FROM questions GROUP BY 1"""

TAG_MONTH_TREND_SQL = f"""WITH {STATS_CTE_SQL}
SELECT tag, creation_month, questions,
       lag(creation_month) OVER w AS prev_month, lag(questions) OVER w AS prev_questions,
       questions - lag(questions) OVER w AS change,
       questions::DOUBLE / sum(questions) OVER (PARTITION BY creation_month) AS share
FROM stats WINDOW w AS (PARTITION BY tag ORDER BY creation_month)"""

CLOSED_BY_CLOSE_MONTH_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
closed AS (SELECT unnest(tags) AS tag, creation_date, closed_date FROM questions WHERE closed_date IS NOT NULL)
SELECT tag, strftime(closed_date, '%Y%m') AS close_month, count(*)::BIGINT AS closed_questions,
       sum(epoch_ms(closed_date) - epoch_ms(creation_date))::BIGINT AS total_time_closing_ms,
       (sum(epoch_ms(closed_date) - epoch_ms(creation_date)) // 86400000)::BIGINT AS total_days,
       count_if(closed_date < creation_date)::BIGINT AS closed_before_created
FROM closed GROUP BY 1, 2"""

_LATEST_CTE_SQL = f"""{CLASSIFIED_LINES_SQL},
latest AS (
  SELECT id, arg_max({{'creation_date': creation_date, 'closed_date': closed_date,
                      'deletion_date': deletion_date, 'score': score, 'user_id': user_id,
                      'answer_count': answer_count, 'tags': tags, 'seq': seq, 'arrival_ts': arrival_ts}}, seq) AS q,
         count(*)::BIGINT AS versions
  FROM questions GROUP BY id)"""

QUESTION_LATEST_SQL = f"""WITH {_LATEST_CTE_SQL}
SELECT id, q.creation_date, q.closed_date, q.deletion_date, q.score, q.user_id, q.answer_count, q.tags,
       q.seq, q.arrival_ts, versions FROM latest"""

TAG_MONTH_STATS_LATEST_SQL = f"""WITH {_LATEST_CTE_SQL},
latest_rows AS (
  SELECT unnest(q.tags) AS tag, strftime(q.creation_date, '%Y%m') AS creation_month,
         q.closed_date IS NOT NULL AS closed,
         coalesce(epoch_ms(q.closed_date) - epoch_ms(q.creation_date), 0)::BIGINT AS time_to_close_ms,
         q.score AS score, q.user_id AS user_id, q.answer_count AS answer_count
  FROM latest)
SELECT tag, creation_month, {TAG_MONTH_MEASURES_SQL} FROM latest_rows GROUP BY tag, creation_month"""
