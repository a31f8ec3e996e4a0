"""Batch jobs for month-change panes over the feed and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import ordered, panes
from tagpulse.operators.tags import TAG_ROW_MEASURES
from tagpulse.plans import feed, topic
from tagpulse.plans.feed import CLASSIFIED_LINES_SQL, MONTH_NAMES_SQL, TAG_MONTH_MEASURES_SQL
from tagpulse.sources import feeds

PANE_MEASURES = [
    "questions", "closed_questions", "total_time_closing", "total_score",
    "unique_users", "answer_count",
]
FEED_ORDER = ["seq", "tag_pos"]
TOPIC_ORDER = ["offset", "tag_pos"]


def _feed_blocks(spark, source_dir, lines_per_block):
    return ordered.blocks_for(feeds.question_lines(spark, source_dir), "seq", lines_per_block)


def arrival_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-hour tumbling arrival window of every tag row."""
    rows = feed.tag_rows(spark, source_dir)
    w = F.window("arrival_ts", "1 hour")
    return rows.select(
        "seq", "tag_pos", w.start.alias("window_start"), w.end.alias("window_end")
    )


def month_changes(spark: SparkSession, source_dir: str, lines_per_block: int = 1_000_000) -> DataFrame:
    """Flag each tag row whose month differs from its key's previous row."""
    rows = feed.tag_rows(spark, source_dir).select(
        "seq", "tag_pos", "tag_initial", "creation_month"
    )
    blocks = _feed_blocks(spark, source_dir, lines_per_block)
    return panes.month_change_flags(rows, ["tag_initial"], FEED_ORDER, blocks).select(
        "seq", "tag_pos", "tag_initial", "creation_month", "month_changed"
    )


def feed_panes(
    spark: SparkSession, source_dir: str, key=("tag_initial",), lines_per_block: int = 1_000_000
) -> DataFrame:
    """Pane measures of every pane, fired or not, keyed by ``key``."""
    key = list(key)
    # Only what the panes need: these rows are shuffled and written as they are.
    rows = feed.tag_rows(spark, source_dir).select(
        *dict.fromkeys([*key, "tag"]), *FEED_ORDER, "arrival_ts", "creation_month", *TAG_ROW_MEASURES
    )
    blocks = _feed_blocks(spark, source_dir, lines_per_block)
    assigned = panes.assign_panes(rows, key, FEED_ORDER, "arrival_ts", blocks)
    return panes.pane_measures(assigned, key)


def month_change_panes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fired panes per tag initial and arrival hour, with tag and month measures."""
    p = feed_panes(spark, source_dir).where(F.col("fired"))
    return p.select(
        "tag_initial", "window_start", "pane", "fired", "tag", "creation_month", *PANE_MEASURES
    )


def window_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panes still open when their hour ends, returned unfired."""
    p = feed_panes(spark, source_dir).where(~F.col("fired"))
    return p.select(
        "tag_initial", "window_start", "pane", "fired", "tag", "creation_month", *PANE_MEASURES
    )


def panes_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panes keyed by the full tag, fired or not."""
    p = feed_panes(spark, source_dir, key=("tag",))
    return p.select("tag", "window_start", "pane", "fired", "creation_month", *PANE_MEASURES)


def partition_panes(spark: SparkSession, source_dir: str, messages_per_block: int = 1_000_000) -> DataFrame:
    """Panes over the topic, keyed by (partition, tag initial), ordered by offset."""
    rows = topic.topic_tag_rows(spark, source_dir)
    blocks = ordered.blocks_for(feeds.topic_messages(spark, source_dir), "offset", messages_per_block)
    key = ["partition", "tag_initial"]
    assigned = panes.assign_panes(rows, key, TOPIC_ORDER, "arrival_ts", blocks)
    return panes.pane_measures(assigned, key).select(
        "partition", "tag_initial", "window_start", "pane", "fired", "tag", "creation_month",
        *PANE_MEASURES,
    )


# -- expected results as DuckDB SQL, used by the tests ----------------------

ARRIVAL_WINDOWS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT seq, tag_pos, date_trunc('hour', arrival_ts) AS window_start, date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end FROM tag_rows"""


def panes_cte_sql(key: str) -> str:
    """All panes of the feed keyed by ``key``, as the relation ``panes``."""
    return f"""{CLASSIFIED_LINES_SQL},
flagged AS (SELECT *, date_trunc('hour', arrival_ts) AS window_start,
  coalesce(lag(creation_month) OVER (PARTITION BY {key} ORDER BY seq, tag_pos) <> creation_month, false)::BIGINT AS flag FROM tag_rows),
placed AS (SELECT *, sum(flag) OVER (PARTITION BY {key}, window_start) AS flags,
  (sum(flag) OVER (PARTITION BY {key}, window_start ORDER BY seq, tag_pos) - flag)::BIGINT AS pane FROM flagged),
grouped AS (SELECT {key}, window_start, pane, pane < flags AS fired, {"" if key == "tag" else "tag, "}creation_month, {TAG_MONTH_MEASURES_SQL}
  FROM placed GROUP BY ALL),
panes AS (SELECT * EXCLUDE (total_time_closing_ms), (total_time_closing_ms // 86400000)::BIGINT AS total_time_closing FROM grouped)"""


_MEASURES_SQL = ", ".join(PANE_MEASURES)
_BY_INITIAL_SQL = f"SELECT tag_initial, window_start, pane, fired, tag, creation_month, {_MEASURES_SQL} FROM panes"

MONTH_CHANGE_PANES_SQL = f"WITH {panes_cte_sql('tag_initial')} {_BY_INITIAL_SQL} WHERE fired"
WINDOW_EXPIRY_SQL = f"WITH {panes_cte_sql('tag_initial')} {_BY_INITIAL_SQL} WHERE NOT fired"
PANES_BY_TAG_SQL = f"WITH {panes_cte_sql('tag')} SELECT tag, window_start, pane, fired, creation_month, {_MEASURES_SQL} FROM panes"

TAG_MONTH_PANE_STREAM_SQL = f"""WITH {panes_cte_sql('tag_initial')}
SELECT tag_initial, window_start, pane, fired, tag, {MONTH_NAMES_SQL} AS month, substr(creation_month, 1, 4) AS year, {_MEASURES_SQL}
FROM panes p WHERE fired OR window_start < (SELECT max(window_start) FROM panes q WHERE q.tag_initial = p.tag_initial)"""
