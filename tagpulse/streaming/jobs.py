"""Continuous jobs from a folder of feed files or the message topic to the
report table.

Each ``run_*`` function starts its queries against explicit folders and
drains what is available; run it again with the same folders to resume from
committed progress.  For a live deployment, pass a processing-time trigger.  The
``(spark, source_dir)`` forms stream the stored tables of ``source_dir`` into
a fresh job folder and return what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.operators import parse, tags
from tagpulse.plans import topic
from tagpulse.plans.feed import STATS_CTE_SQL, TAG_MONTH_STATS_SQL, report_columns_sql
from tagpulse.session import job_folder, prefer_rocksdb_state
from tagpulse.sources import feeds, tables
from tagpulse.streaming import corrections, live, months, panes, runner

LINE_KEEP = ("seq", "arrival_ts")
TOPIC_KEEP = ("partition", "offset", "arrival_ts")

def stream_tag_rows(lines: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """(tag rows of valid lines, rejected lines) of a stream of raw lines."""
    classified = parse.classify_lines(lines, keep=keep)
    rows = tags.explode_tags(parse.valid_questions(classified, keep), carry=(*keep, "creation_date"))
    reject_keep = tuple(k for k in keep if k != "arrival_ts")
    return rows, parse.rejected_lines(classified, keep=reject_keep)


def _file_lines(spark, source_dir, max_files_per_trigger=None):
    return feeds.stream_question_lines(
        spark, source_dir, name_glob="question_lines*.parquet", max_files_per_trigger=max_files_per_trigger
    )


def _topic_lines(spark, source_dir, max_files_per_trigger=None):
    messages = feeds.stream_topic_messages(
        spark, source_dir, name_glob="topic_messages*.parquet", max_files_per_trigger=max_files_per_trigger
    )
    return feeds.topic_lines(messages)


# -- monthly totals on a stream ------------------------------------------------

def run_month_totals(
    rows: DataFrame, root: str, name: str, grace_days: int | None = 0, trigger: dict | None = None, report: bool = False
) -> tuple[DataFrame, runner.StreamRun]:
    """Stream tag rows into monthly totals or report rows under ``root``; see :mod:`tagpulse.streaming.months`."""
    totals = months.MonthTotals(rows.sparkSession, f"{root}/totals", grace_days, report)
    wanted = rows.select("tag", "creation_month", "creation_date", *tags.TAG_ROW_MEASURES)
    writer = wanted.writeStream.option("checkpointLocation", f"{root}/_checkpoints/totals").foreachBatch(totals.add)
    run = runner.drain(name, writer, trigger)
    run.late_rows_dropped = totals.late_rows()
    return totals.read(), run


def run_closed_months(
    spark: SparkSession, lines: DataFrame, root: str, grace_days: int = 0, trigger: dict | None = None
) -> tuple[DataFrame, runner.StreamRun]:
    """Stream closed-month totals of raw lines into ``root``."""
    rows, _ = stream_tag_rows(lines, LINE_KEEP)
    out, run = run_month_totals(rows, root, "closed_months", grace_days, trigger)
    runner.write_metrics(spark, f"{root}/_metrics/run-{_stamp()}", [run])
    return out, run


def closed_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per tag and month, each released once a later month appears."""
    return run_closed_months(spark, _file_lines(spark, source_dir), job_folder(spark, "closed_months"))[0]


def closed_months_grace(spark: SparkSession, source_dir: str, grace_days: int = 7) -> DataFrame:
    """Totals per tag and month, released once creation times pass the
    month's end by ``grace_days`` days."""
    root = job_folder(spark, "closed_months_grace")
    return run_closed_months(spark, _file_lines(spark, source_dir), root, grace_days)[0]


# -- report streams with quarantine --------------------------------------------

def run_month_report_stream(spark: SparkSession, lines: DataFrame, keep, root: str, name: str, grace_days: int = 0):
    """The report table of closed months, and the quarantine of rejected lines.
    Each has its own checkpoint."""
    rows, rejects = stream_tag_rows(lines, keep)
    released, report_run = run_month_totals(rows, root, f"{name}_report", grace_days, report=True)
    quarantine = runner.to_parquet(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    runs = [report_run, runner.drain(f"{name}_quarantine", quarantine)]
    runner.write_metrics(spark, f"{root}/_metrics/run-{_stamp()}", runs)
    return released, runs


def _stamp() -> str:
    return uuid.uuid4().hex[:12]


def tag_month_file_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed files to the report table; each tag and month released once."""
    root = job_folder(spark, "tag_month_file_stream")
    return run_month_report_stream(spark, _file_lines(spark, source_dir), LINE_KEEP, root, "file_stream")[0]


def tag_month_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic messages to the report table; each tag and month released once."""
    root = job_folder(spark, "tag_month_stream")
    return run_month_report_stream(spark, _topic_lines(spark, source_dir), TOPIC_KEEP, root, "topic_stream")[0]


def tag_month_stream_grace(spark: SparkSession, source_dir: str, grace_days: int = 7) -> DataFrame:
    """Topic messages to report rows, each (tag, month) released once creation
    times have passed the month's end by ``grace_days`` days; rejects are
    quarantined."""
    root = job_folder(spark, "tag_month_stream_grace")
    lines = _topic_lines(spark, source_dir)
    return run_month_report_stream(spark, lines, TOPIC_KEEP, root, "topic_grace", grace_days)[0]


# -- running totals, updated every micro-batch ---------------------------------

def run_running_totals(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Running per-(tag, month) totals: every micro-batch releases the months it
    touches anew; nothing is ever dropped as late."""
    rows, _ = stream_tag_rows(lines, LINE_KEEP)
    return run_month_totals(rows, root, "running_totals", grace_days=None)[0]


def running_tag_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_folder(spark, "running_tag_month_totals")
    return run_running_totals(spark, _file_lines(spark, source_dir), root)


# -- months that stay right -------------------------------------------------------

def run_month_corrections(lines: DataFrame, root: str, trigger: dict | None = None) -> corrections.MonthCorrections:
    """Stream raw lines in seq order into released months and the log of their corrections."""
    spark = lines.sparkSession
    found = corrections.MonthCorrections(spark, f"{root}/rows")
    writer = lines.writeStream.option("checkpointLocation", f"{root}/_checkpoints/rows").foreachBatch(found.add)
    runner.drain("month_corrections", writer, trigger)
    tables.VersionedTable(spark, f"{root}/released").write(found.released())
    tables.VersionedTable(spark, f"{root}/log").write(found.log())
    return found


def month_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late questions changed the months that had been released before them."""
    root = job_folder(spark, "month_corrections")
    run_month_corrections(_file_lines(spark, source_dir), root)
    return tables.VersionedTable(spark, f"{root}/log").read()


# -- history and topic in one report ---------------------------------------------

def run_live_report(
    spark: SparkSession, archive: DataFrame, lines: DataFrame, messages: DataFrame, root: str, trigger: dict | None = None
) -> DataFrame:
    """Keep one report over typed questions, feed lines and a stream of topic messages.

    The first two are loaded once, before the first micro-batch.  With a
    processing-time ``trigger`` the job goes on until it is stopped.
    """
    report = live.LiveReport(spark, root)
    report.load(archive, lines)
    _, rejects = stream_tag_rows(feeds.topic_lines(messages), TOPIC_KEEP)
    quarantine = runner.to_parquet(rejects, f"{root}/quarantine/topic", f"{root}/_checkpoints/quarantine")
    writer = messages.writeStream.option("checkpointLocation", f"{root}/_checkpoints/report").foreachBatch(report.add)
    runner.drain_all({"live_report": writer, "live_report_quarantine": quarantine}, trigger)
    return report.read()


def live_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report over all history and the topic, brought up to date with each micro-batch."""
    messages = feeds.stream_topic_messages(spark, source_dir, name_glob="topic_messages*.parquet")
    archive, lines = feeds.question_archive(spark, source_dir), feeds.question_lines(spark, source_dir)
    return run_live_report(spark, archive, lines, messages, job_folder(spark, "live_report"))


# -- appending report rows -------------------------------------------------------

def run_table_sink(spark: SparkSession, report_rows: DataFrame, name: str, location: str, checkpoint: str) -> DataFrame:
    """Append a stream of report rows to the catalog table ``name`` (created
    at ``location`` if absent) under the nine report columns."""
    tables.create_table(spark, name, schemas.REPORT, location)
    writer = (
        report_rows.select(*schemas.REPORT_COLUMNS).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    prefer_rocksdb_state(spark)
    query = writer.trigger(availableNow=True).queryName(f"sink_{name}").toTable(name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(schemas.REPORT).parquet(location)


def table_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the stored report rows into a report table; returns its rows."""
    root = job_folder(spark, "table_sink")
    rows = feeds.stream_report_rows(spark, source_dir, name_glob="report_history*.parquet")
    return run_table_sink(spark, rows, f"report_{_stamp()}", f"{root}/report", f"{root}/_checkpoints/sink")


def topic_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic's messages as decoded lines, streamed into a file table
    from the earliest stored message."""
    root = job_folder(spark, "topic_ingest")
    lines = _topic_lines(spark, source_dir).select("partition", "offset", "arrival_ts", "value")
    runner.drain("topic_ingest", runner.to_parquet(lines, f"{root}/lines", f"{root}/_checkpoints/lines"))
    return runner.read_sink(spark, f"{root}/lines", "partition INT, offset BIGINT, arrival_ts TIMESTAMP, value STRING")


def run_topic_dedupe(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Each message of a stream once, with its number of copies.

    Messages are stored as they arrive, by a file sink that survives a crash
    without losing or repeating one; copies are folded when the table is read.
    So a micro-batch costs no more than its own rows, however late a copy is.
    """
    runner.drain("topic_dedupe", runner.to_parquet(messages, f"{root}/messages", f"{root}/_checkpoints/messages"))
    return topic.fold_copies(runner.read_sink(spark, f"{root}/messages", schemas.TOPIC_MESSAGES))


def topic_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each topic message once, with its number of stored copies."""
    root = job_folder(spark, "topic_dedupe")
    messages = feeds.stream_topic_messages(spark, source_dir, name_glob="topic_messages*.parquet")
    return run_topic_dedupe(spark, messages, root)


# -- month-change panes ----------------------------------------------------------

def run_pane_totals(rows: DataFrame, rejects: DataFrame, totals: panes.PaneTotals, name: str) -> panes.PaneTotals:
    """Stream tag rows into ``totals``, and rejected lines into the folder ``quarantine`` beside them."""
    root = totals.root
    writer = rows.writeStream.option("checkpointLocation", f"{root}/_checkpoints/panes").foreachBatch(totals.add)
    quarantine = runner.to_parquet(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    runs = [runner.drain(name, writer), runner.drain(f"{name}_quarantine", quarantine)]
    runner.write_metrics(rows.sparkSession, f"{root}/_metrics/run-{_stamp()}", runs)
    return totals


def run_pane_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Month-change panes per tag initial and arrival hour."""
    rows, rejects = stream_tag_rows(lines, LINE_KEEP)
    return run_pane_totals(rows, rejects, panes.PaneTotals(spark, root), "pane_stream").read()


def tag_month_pane_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panes per tag initial and arrival hour, released on month changes."""
    root = job_folder(spark, "tag_month_pane_stream")
    return run_pane_stream(spark, _file_lines(spark, source_dir), root)


def run_live_panes(spark: SparkSession, lines: DataFrame, root: str) -> panes.PaneTotals:
    """Panes with hours taken from the clock; read them with the time of reading,
    and the last pane of a quiet key is released once its hour is over."""
    rows, rejects = stream_tag_rows(lines, LINE_KEEP)
    totals = panes.PaneTotals(spark, root, time_col="received_ts")
    return run_pane_totals(rows.withColumn("received_ts", F.current_timestamp()), rejects, totals, "live_panes")


def live_arrival_panes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pane job with hours taken from the clock when lines are received."""
    root = job_folder(spark, "live_arrival_panes")
    return run_live_panes(spark, _file_lines(spark, source_dir), root).read(dt.datetime.now(dt.timezone.utc))


def run_topic_pane_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Month-change panes over decoded topic lines, keyed by (partition, tag
    initial) and ordered by offset, the only order a topic keeps."""
    rows, rejects = stream_tag_rows(lines, TOPIC_KEEP)
    totals = panes.PaneTotals(spark, root, {"partition": "INT", "tag_initial": "STRING"}, ("offset", "tag_pos"))
    return run_pane_totals(rows, rejects, totals, "topic_pane_stream").read()


def topic_pane_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panes per topic partition, tag initial and hour, released on month changes."""
    root = job_folder(spark, "topic_pane_stream")
    return run_topic_pane_stream(spark, _topic_lines(spark, source_dir), root)


# -- expected results as DuckDB SQL, used by the tests ----------------------

CLOSED_MONTHS_SQL = f"""WITH {STATS_CTE_SQL}
SELECT * FROM stats WHERE creation_month <> (SELECT max(creation_month) FROM stats)"""

CLOSED_MONTHS_GRACE_SQL = f"""WITH {STATS_CTE_SQL}
SELECT * FROM stats
WHERE strptime(creation_month || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY
      <= (SELECT max(creation_date) FROM questions)"""

TAG_MONTH_FILE_STREAM_SQL = f"""WITH {STATS_CTE_SQL},
closed AS (SELECT * FROM stats WHERE creation_month <> (SELECT max(creation_month) FROM stats))
{report_columns_sql('closed')}"""

RUNNING_TAG_MONTH_TOTALS_SQL = TAG_MONTH_STATS_SQL
TABLE_SINK_SQL = "SELECT * FROM report_history"
