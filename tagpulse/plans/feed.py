"""Jobs over the raw file feed (``question_lines``): parsing, cleaning,
tag expansion and the per-tag monthly measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import (
    clean_int,
    feed_fields,
    optional_timestamp,
    optional_timestamp_ok,
    parse_instant,
    split_tag_field,
)
from tagpulse.operators import measures, parse, tags
from tagpulse.sources import feeds


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.question_lines(spark, source_dir)


def questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse.parse_questions(lines(spark, source_dir))


def tag_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return tags.explode_tags(questions(spark, source_dir))


# -- parsing -----------------------------------------------------------------

def parse_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed questions of the valid feed lines, with seq and arrival time."""
    return questions(spark, source_dir)


def reject_malformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid feed lines with the first reason that applies."""
    return parse.reject_malformed(lines(spark, source_dir))


def strict_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed questions; evaluating the result fails on any malformed line."""
    return parse.strict_parse(lines(spark, source_dir))


def clean_ints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score, user and answer count of every line, cleaned (null when invalid)."""
    f = parse.with_fields(lines(spark, source_dir))
    return f.select(
        "seq",
        clean_int(F.get("_fields", 4)).alias("score"),
        clean_int(F.get("_fields", 5)).alias("user_id"),
        clean_int(F.get("_fields", 6)).alias("answer_count"),
    )


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The creation date of every line as an instant (null when invalid)."""
    f = parse.with_fields(lines(spark, source_dir))
    return f.select("seq", parse_instant(F.get("_fields", 1)).alias("creation_date"))


def parse_optional_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed and deletion dates of every line, with a validity flag each."""
    f = parse.with_fields(lines(spark, source_dir))
    closed, deleted = F.get("_fields", 2), F.get("_fields", 3)
    return f.select(
        "seq",
        optional_timestamp(closed).alias("closed_date"),
        optional_timestamp_ok(closed).alias("closed_ok"),
        optional_timestamp(deleted).alias("deletion_date"),
        optional_timestamp_ok(deleted).alias("deletion_ok"),
    )


def split_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag list of every line that has at least eight fields."""
    f = parse.with_fields(lines(spark, source_dir))
    return f.where(F.size("_fields") >= 8).select(
        "seq", split_tag_field(F.get("_fields", 7)).alias("tags")
    )


def explode_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tag occurrence of each valid line."""
    return tag_rows(spark, source_dir)


# -- measures ----------------------------------------------------------------

def tag_month_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six measures per (tag, creation month) over the whole feed."""
    return measures.tag_month_stats(tag_rows(spark, source_dir))


def _one_measure(spark, source_dir, *cols):
    return tag_month_stats(spark, source_dir).select("tag", "creation_month", *cols)


def question_count(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(F.count(F.lit(1)).alias("questions"))


def closed_count(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(
        F.count_if("closed").cast("long").alias("closed_questions")
    )


def closing_time_total(spark: SparkSession, source_dir: str) -> DataFrame:
    from tagpulse.functions import whole_days

    rows = tag_rows(spark, source_dir)
    agg = rows.groupBy("tag", "creation_month").agg(
        F.sum("time_to_close_ms").cast("long").alias("total_time_closing_ms")
    )
    return agg.withColumn("total_time_closing", whole_days("total_time_closing_ms"))


def score_total(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(
        F.sum("score").cast("long").alias("total_score")
    )


def unique_users(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(
        F.count_distinct("user_id").cast("long").alias("unique_users")
    )


def answer_total(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(
        F.sum("answer_count").cast("long").alias("answer_count")
    )


def approx_unique_users(spark: SparkSession, source_dir: str, lg_buckets: int = 12) -> DataFrame:
    """Distinct askers per (tag, month) from HyperLogLog sketches.

    A sketch is of bounded size, so a hot group costs little more memory than a
    cold one and no (group, user) de-duplication shuffle is needed.  Small groups
    are kept as a list of values and counted nearly exactly; with 2 to the
    ``lg_buckets`` buckets the others are off by about 1.6 % at one sigma.
    """
    rows = tag_rows(spark, source_dir)
    return rows.groupBy("tag", "creation_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_buckets))).alias("unique_users")
    )


def format_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column report over the whole feed."""
    return measures.format_report(tag_month_stats(spark, source_dir))


# -- expected results as DuckDB SQL, used by the tests ----------------------
# Tables are views named after the stored tables.  The feed rules are spelled
# out with DuckDB functions; offsets and fractions are applied by hand because
# DuckDB's TIMESTAMP cast ignores offsets.

_WS = r"'[ \t\n\x0B\f\r]'"
_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"


def _sql_instant(s: str) -> str:
    # s: a white-space-free field; returns an expression for the UTC instant or NULL.
    return f"""(CASE WHEN regexp_full_match({s}, {_ISO})
        AND (length({s}) = 10 OR (TRY_CAST(substr({s}, 12, 2) AS INT) <= 23
             AND coalesce(TRY_CAST(regexp_extract({s}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 2) AS INT), 0) <= 18
             AND coalesce(TRY_CAST(regexp_extract({s}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 3) AS INT), 0) <= 59))
      THEN TRY_CAST(substr({s}, 1, 10) || ' ' || (CASE WHEN length({s}) > 10 THEN substr({s}, 12, 8) ELSE '00:00:00' END) AS TIMESTAMP)
        + to_milliseconds(coalesce(TRY_CAST(rpad(substr(nullif(regexp_extract({s}, '[.]([0-9]+)', 1), ''), 1, 3), 3, '0') AS INT), 0))
        - (CASE WHEN regexp_matches({s}, '[+-][0-9]{{2}}:[0-9]{{2}}$')
             THEN (CASE WHEN regexp_extract({s}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 1) = '-' THEN -1 ELSE 1 END)
                  * (coalesce(TRY_CAST(regexp_extract({s}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 2) AS INT), 0) * 60
                     + coalesce(TRY_CAST(regexp_extract({s}, '([+-])([0-9]{{2}}):([0-9]{{2}})$', 3) AS INT), 0))
             ELSE 0 END) * INTERVAL 1 MINUTE
    END)"""


def _sql_int(s: str) -> str:
    return f"""(CASE WHEN {s} = 'NA' THEN 0
        WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"""


CLASSIFIED_LINES_SQL = f"""
fielded AS (
  SELECT seq, arrival_ts, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM question_lines
),
cleaned AS (
  SELECT seq, arrival_ts, value, len(f) AS n, f[1] AS id,
         regexp_replace(f[2], {_WS}, '', 'g') AS c2,
         regexp_replace(f[3], {_WS}, '', 'g') AS c3,
         regexp_replace(f[4], {_WS}, '', 'g') AS c4,
         regexp_replace(f[5], {_WS}, '', 'g') AS c5,
         regexp_replace(f[6], {_WS}, '', 'g') AS c6,
         regexp_replace(f[7], {_WS}, '', 'g') AS c7,
         f[8] AS t8
  FROM fielded
),
typed AS (
  SELECT seq, arrival_ts, value, n, id,
         {_sql_instant('c2')} AS creation_date,
         (CASE WHEN c3 = 'NA' THEN NULL ELSE {_sql_instant('c3')} END) AS closed_date,
         (c3 = 'NA' OR {_sql_instant('c3')} IS NOT NULL) AS closed_ok,
         (CASE WHEN c4 = 'NA' THEN NULL ELSE {_sql_instant('c4')} END) AS deletion_date,
         (c4 = 'NA' OR {_sql_instant('c4')} IS NOT NULL) AS deletion_ok,
         {_sql_int('c5')} AS score, {_sql_int('c6')} AS user_id, {_sql_int('c7')} AS answer_count,
         (CASE WHEN t8 IS NULL THEN NULL WHEN t8 = '' THEN ['']
               WHEN regexp_replace(t8, '[|]+$', '') = '' THEN []::VARCHAR[]
               ELSE string_split(regexp_replace(t8, '[|]+$', ''), '|') END) AS tags
  FROM cleaned
),
classified AS (
  SELECT *, CASE
      WHEN n < 8 THEN 'too_few_fields'
      WHEN creation_date IS NULL OR NOT coalesce(closed_ok, false) OR NOT coalesce(deletion_ok, false) THEN 'bad_timestamp'
      WHEN score IS NULL OR user_id IS NULL OR answer_count IS NULL THEN 'bad_integer'
      WHEN list_contains(tags, '') THEN 'empty_tag'
    END AS reject_reason
  FROM typed
),
questions AS (
  SELECT seq, arrival_ts, id, creation_date, closed_date, deletion_date,
         score, user_id, answer_count, tags
  FROM classified WHERE reject_reason IS NULL
),
tag_rows AS (
  SELECT seq, arrival_ts, id, creation_date, tag_pos::INT AS tag_pos,
         substr(tag, 1, 1) AS tag_initial, tag,
         strftime(creation_date, '%Y%m') AS creation_month,
         coalesce(epoch_ms(closed_date) - epoch_ms(creation_date), 0)::BIGINT AS time_to_close_ms,
         closed_date IS NOT NULL AS closed, score, user_id, answer_count
  FROM (SELECT *, unnest(tags) AS tag, unnest(range(len(tags))) AS tag_pos FROM questions)
)
"""

PARSE_QUESTIONS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT * FROM questions"

REJECT_MALFORMED_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL} SELECT seq, value, reject_reason FROM classified "
    "WHERE reject_reason IS NOT NULL"
)

EXPLODE_TAGS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT * FROM tag_rows"

TAG_MONTH_MEASURES_SQL = """
  count(*)::BIGINT AS questions,
  count_if(closed)::BIGINT AS closed_questions,
  sum(time_to_close_ms)::BIGINT AS total_time_closing_ms,
  sum(score)::BIGINT AS total_score,
  count(DISTINCT user_id)::BIGINT AS unique_users,
  sum(answer_count)::BIGINT AS answer_count
"""

TAG_MONTH_STATS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT tag, creation_month, {TAG_MONTH_MEASURES_SQL}
FROM tag_rows GROUP BY tag, creation_month"""

MONTH_NAMES_SQL = (
    "CASE substr(creation_month, 5, 2) WHEN '01' THEN 'Jan' WHEN '02' THEN 'Feb' "
    "WHEN '03' THEN 'Mar' WHEN '04' THEN 'Apr' WHEN '05' THEN 'May' WHEN '06' THEN 'Jun' "
    "WHEN '07' THEN 'Jul' WHEN '08' THEN 'Aug' WHEN '09' THEN 'Sep' WHEN '10' THEN 'Oct' "
    "WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dec' ELSE '' END"
)

FORMAT_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
stats AS (SELECT tag, creation_month, {TAG_MONTH_MEASURES_SQL} FROM tag_rows GROUP BY tag, creation_month)
SELECT tag, {MONTH_NAMES_SQL} AS month, substr(creation_month, 1, 4) AS year,
       questions, closed_questions, (total_time_closing_ms // 86400000)::BIGINT AS total_time_closing,
       total_score, unique_users, answer_count
FROM stats"""

STATS_CTE_SQL = f"""{CLASSIFIED_LINES_SQL},
stats AS (SELECT tag, creation_month, {TAG_MONTH_MEASURES_SQL} FROM tag_rows GROUP BY tag, creation_month)"""


def report_columns_sql(source: str) -> str:
    """The nine report columns over a relation with creation_month and the
    six measures."""
    return f"""SELECT tag, {MONTH_NAMES_SQL} AS month, substr(creation_month, 1, 4) AS year,
       questions, closed_questions, (total_time_closing_ms // 86400000)::BIGINT AS total_time_closing,
       total_score, unique_users, answer_count FROM {source}"""


QUESTION_COUNT_SQL = f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, questions FROM stats"
CLOSED_COUNT_SQL = f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, closed_questions FROM stats"
CLOSING_TIME_TOTAL_SQL = (
    f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, total_time_closing_ms, "
    "(total_time_closing_ms // 86400000)::BIGINT AS total_time_closing FROM stats"
)
SCORE_TOTAL_SQL = f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, total_score FROM stats"
UNIQUE_USERS_SQL = f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, unique_users FROM stats"
ANSWER_TOTAL_SQL = f"WITH {STATS_CTE_SQL} SELECT tag, creation_month, answer_count FROM stats"
CLEAN_INTS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT seq, score, user_id, answer_count FROM typed"
PARSE_TIMESTAMPS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT seq, creation_date FROM typed"
PARSE_OPTIONAL_TIMESTAMPS_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL} SELECT seq, closed_date, coalesce(closed_ok, false) AS closed_ok, "
    "deletion_date, coalesce(deletion_ok, false) AS deletion_ok FROM typed"
)
SPLIT_TAGS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT seq, tags FROM typed WHERE n >= 8"
