"""Schemas of the inputs and outputs."""

from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

QUESTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("closed_date", T.TimestampType()),
    T.StructField("deletion_date", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("answer_count", T.IntegerType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# Typed questions with their creation month, the partition column of the
# question table.
QUESTIONS_BY_MONTH = T.StructType(
    LINES.fields[:2] + QUESTIONS.fields + [T.StructField("creation_month", T.StringType())]
)

REPORT = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("questions", T.LongType()),
    T.StructField("closed_questions", T.LongType()),
    T.StructField("total_time_closing", T.LongType()),
    T.StructField("total_score", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("answer_count", T.LongType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]
REPORT_KEY = ["tag", "month", "year"]

QUESTION_COLUMNS = [
    "seq", "arrival_ts", "id", "creation_date", "closed_date", "deletion_date",
    "score", "user_id", "answer_count", "tags",
]

REJECT_REASONS = ["too_few_fields", "bad_timestamp", "bad_integer", "empty_tag"]
