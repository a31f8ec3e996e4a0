"""Readers of the raw inputs, batch and streaming.

Every reader takes the folder that holds the tables and returns a DataFrame
with the columns the jobs need; column pruning and filters reach the Parquet
scan because nothing here forces materialisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.functions import decode_utf8
from tagpulse.session import use_utc


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _ts(df: DataFrame, *cols: str) -> DataFrame:
    # Stored instants may load as TIMESTAMP_NTZ; the jobs work on TIMESTAMP (UTC).
    return df.withColumns({c: F.col(c).cast("timestamp") for c in cols})


def question_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file feed: ``seq``, ``arrival_ts`` and one raw ``value`` per row."""
    use_utc(spark)
    df = spark.read.parquet(table_path(source_dir, "question_lines"))
    return _ts(df.select("seq", "arrival_ts", "value"), "arrival_ts")


def topic_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dump of the topic with the Kafka source's seven columns."""
    use_utc(spark)
    df = spark.read.parquet(table_path(source_dir, "topic_messages"))
    return _ts(df.select(*schemas.TOPIC_MESSAGES.fieldNames()), "timestamp")


def question_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed questions of an older period."""
    use_utc(spark)
    df = spark.read.parquet(table_path(source_dir, "question_archive"))
    return _ts(
        df.select(*schemas.QUESTIONS.fieldNames()),
        "creation_date", "closed_date", "deletion_date",
    )


def report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the existing report table."""
    use_utc(spark)
    return spark.read.parquet(table_path(source_dir, "report_history")).select(
        *schemas.REPORT_COLUMNS
    )


def topic_lines(messages: DataFrame) -> DataFrame:
    """Messages as text lines: tombstones dropped, values decoded as UTF-8
    with invalid bytes replaced, key ignored; the message timestamp becomes
    the arrival time.  Works on batch and streaming DataFrames."""
    return messages.where(F.col("value").isNotNull()).select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        decode_utf8("value").alias("value"),
    )


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a live topic as a stream (needs the Kafka connector).

    Without stored progress the stream starts from ``starting_offsets``; with
    a checkpoint it resumes from the committed offsets.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def stream_table(
    spark: SparkSession,
    folder: str,
    name_glob: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files landing in ``folder`` as a stream.

    New files matching ``name_glob`` are picked up as they arrive; the source
    remembers processed files in the query checkpoint.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_question_lines(spark, source_dir, name_glob="question_lines*.parquet", max_files_per_trigger=None):
    df = stream_table(spark, source_dir, name_glob, schemas.LINES, max_files_per_trigger)
    return df.select("seq", "arrival_ts", "value")


def stream_topic_messages(spark, source_dir, name_glob="topic_messages*.parquet", max_files_per_trigger=None):
    return stream_table(spark, source_dir, name_glob, schemas.TOPIC_MESSAGES, max_files_per_trigger)


def stream_report_rows(spark, source_dir, name_glob="report_history*.parquet", max_files_per_trigger=None):
    return stream_table(spark, source_dir, name_glob, schemas.REPORT, max_files_per_trigger)
