"""One row per tag occurrence, with the derived month, close duration and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import close_duration_ms, month_key, tag_initial

TAG_ROW_MEASURES = ["time_to_close_ms", "closed", "score", "user_id", "answer_count"]


def explode_tags(questions: DataFrame, carry=("seq", "arrival_ts", "id", "creation_date")) -> DataFrame:
    """Expand typed questions into tag rows.

    Per-question values (month, closed flag, duration) are derived before the
    ``posexplode`` so they are computed once per question, not once per tag.
    A repeated tag gives repeated rows; an empty list gives none.
    """
    pre = questions.select(
        *carry,
        month_key("creation_date").alias("creation_month"),
        F.col("closed_date").isNotNull().alias("closed"),
        close_duration_ms("creation_date", "closed_date").alias("time_to_close_ms"),
        "score", "user_id", "answer_count", "tags",
    )
    exploded = pre.select(
        *carry,
        F.posexplode("tags").alias("tag_pos", "tag"),
        "creation_month", "time_to_close_ms", "closed", "score", "user_id", "answer_count",
    )
    return exploded.select(
        *carry,
        F.col("tag_pos").cast("int").alias("tag_pos"),
        tag_initial("tag").alias("tag_initial"),
        "tag", "creation_month", "time_to_close_ms", "closed",
        "score", "user_id", "answer_count",
    )
