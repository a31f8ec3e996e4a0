"""Streams cut into micro-batches, stopped and resumed.

The feed is split into files in seq order; with one file per trigger each file
is one micro-batch.  Results are checked against batch computations.
"""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.operators import measures, parse, tags
from tagpulse.plans import feed
from tagpulse.plans import panes as batch_panes
from tagpulse.sources import feeds, tables
from tagpulse.streaming import jobs, panes

PARTS = 4


def split_table(src: str, name: str, dest: str, parts: int, order: str) -> list[str]:
    """Write ``parts`` files of ``src/name.parquet`` in ``order`` under ``dest``,
    with increasing modification times so a file stream takes them in order."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths, now = [], time.time() - 1000
    for i in range(parts):
        path = f"{dest}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def file_lines(spark, folder):
    return feeds.stream_question_lines(spark, folder, name_glob="question_lines-*.parquet", max_files_per_trigger=1)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def cut_feed(small, scratch):
    folder = f"{scratch}/feed"
    split_table(small, "question_lines", folder, PARTS, "seq")
    return folder


def expected_closed_months(spark, folder):
    """Closed months over the cut feed, one file per micro-batch, and the late rows.

    A month closes when a later one has been read; rows of it in later files
    are late.  The newest month stays open."""
    lines = spark.read.parquet(f"{folder}/question_lines-*.parquet").withColumn(
        "part", F.regexp_extract(F.input_file_name(), r"-(\d+)\.parquet", 1).cast("int")
    )
    rows = tags.explode_tags(parse.parse_questions(lines, keep=("seq", "arrival_ts", "part")),
                             carry=("seq", "part", "creation_date"))
    newest = {r.part: r.m for r in rows.groupBy("part").agg(F.max("creation_month").alias("m")).collect()}
    on_time = F.lit(True)
    for part in newest:
        before = max([newest[q] for q in range(part)], default="")
        on_time = on_time & ~((F.col("part") == part) & (F.col("creation_month") < before))
    kept = rows.where(on_time)
    return measures.tag_month_stats(kept).where(F.col("creation_month") != max(newest.values())), rows.count() - kept.count()


def test_closed_months_drop_and_count_late_rows(spark, cut_feed, scratch):
    want, late = expected_closed_months(spark, cut_feed)
    got, run = jobs.run_closed_months(spark, file_lines(spark, cut_feed), f"{scratch}/out")
    assert run.late_rows_dropped == late > 0
    assert run.batches == PARTS
    assert same(got, want)


def test_closed_months_resume_after_stop(spark, small, scratch):
    folder = f"{scratch}/feed"
    paths = split_table(small, "question_lines", folder, PARTS, "seq")
    held = [p + ".held" for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)
    root = f"{scratch}/out"
    jobs.run_closed_months(spark, file_lines(spark, folder), root)
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
    got, run = jobs.run_closed_months(spark, file_lines(spark, folder), root)
    want, late = expected_closed_months(spark, folder)
    assert same(got, want)
    assert run.late_rows_dropped == late


def test_closed_months_single_batch_is_batch_minus_newest_month(spark, small, scratch):
    got, run = jobs.run_closed_months(spark, jobs._file_lines(spark, small), f"{scratch}/out")
    stats = feed.tag_month_stats(spark, small)
    newest = stats.agg(F.max("creation_month")).first()[0]
    assert run.late_rows_dropped == 0
    assert same(got, stats.where(F.col("creation_month") != newest))


def tag_rows(spark, *rows):
    """Made-up tag rows of (creation date, user)."""
    return spark.createDataFrame([("a", d, u) for d, u in rows], "tag STRING, creation_date STRING, user_id INT").select(
        "tag", F.col("creation_date").cast("timestamp"), F.regexp_replace(F.substring("creation_date", 1, 7), "-", "").alias("creation_month"),
        "user_id", F.lit(True).alias("closed"), F.lit(5).cast("long").alias("time_to_close_ms"), F.lit(1).alias("score"), F.lit(2).alias("answer_count"),
    )


def test_running_totals_equal_batch_however_cut(spark, cut_feed, small, scratch):
    got = jobs.run_running_totals(spark, file_lines(spark, cut_feed), f"{scratch}/out")
    assert same(got, feed.tag_month_stats(spark, small))


def test_pane_stream_does_not_depend_on_cuts(spark, cut_feed, small, scratch):
    cut = jobs.run_pane_stream(spark, file_lines(spark, cut_feed), f"{scratch}/cut")
    whole = jobs.run_pane_stream(spark, jobs._file_lines(spark, small), f"{scratch}/whole")
    assert same(cut, whole)


def test_pane_stream_equals_batch_panes_less_last_open(spark, small, scratch):
    got = jobs.run_pane_stream(spark, jobs._file_lines(spark, small), f"{scratch}/out")
    allp = batch_panes.feed_panes(spark, small)
    last = allp.groupBy("tag_initial").agg(F.max("window_start").alias("_last"))
    want = allp.join(last, "tag_initial").where(F.col("fired") | (F.col("window_start") != F.col("_last")))
    assert got.count() == want.count()
    assert same(
        got.select("tag_initial", "window_start", "pane", "fired", "tag", "questions", "total_time_closing", "unique_users"),
        want.select("tag_initial", "window_start", "pane", "fired", "tag", "questions", "total_time_closing", "unique_users"),
    )


def test_table_sink_keeps_every_row_once_across_restarts(spark, small, scratch):
    folder = f"{scratch}/history"
    paths = split_table(small, "report_history", folder, 3, "tag")
    os.rename(paths[2], paths[2] + ".held")
    args = ("report_sink_test", f"{scratch}/table", f"{scratch}/ckpt")
    rows = feeds.stream_report_rows(spark, folder, name_glob="report_history-*.parquet", max_files_per_trigger=1)
    jobs.run_table_sink(spark, rows, *args)
    os.rename(paths[2] + ".held", paths[2])
    rows = feeds.stream_report_rows(spark, folder, name_glob="report_history-*.parquet", max_files_per_trigger=1)
    got = jobs.run_table_sink(spark, rows, *args)
    assert same(got, feeds.report_history(spark, small))


def test_quarantine_of_report_stream_holds_every_reject(spark, small, scratch):
    root = f"{scratch}/out"
    out, _ = jobs.run_month_report_stream(spark, jobs._file_lines(spark, small), jobs.LINE_KEEP, root, "t")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert same(quarantined.select("seq", "value", "reject_reason"), feed.reject_malformed(spark, small))
    assert out.dtypes == spark.createDataFrame([], schemas.REPORT).dtypes


def test_topic_pane_stream_equals_batch_partition_panes_less_last_open(spark, small, scratch):
    got = jobs.run_topic_pane_stream(spark, jobs._topic_lines(spark, small), f"{scratch}/out")
    allp = batch_panes.partition_panes(spark, small)
    key = ["partition", "tag_initial"]
    last = allp.groupBy(*key).agg(F.max("window_start").alias("_last"))
    want = allp.join(last, key).where(F.col("fired") | (F.col("window_start") != F.col("_last")))
    cols = [*key, "window_start", "pane", "fired", "tag", "questions", "total_score", "unique_users"]
    assert got.count() == want.count()
    assert same(got.select(*cols), want.select(*cols))


def pane_rows(spark, *rows):
    """Made-up tag rows of (seq, arrival, month)."""
    return spark.createDataFrame(
        [(seq, 0, "a", dt.datetime.fromisoformat(f"2024-03-01T{at}:00+00:00"), "ab", month, 0, True, 1, seq % 3, 1) for seq, at, month in rows],
        "seq long, tag_pos int, tag_initial string, arrival_ts timestamp, tag string, creation_month string, time_to_close_ms long, "
        "closed boolean, score int, user_id int, answer_count int",
    )


INTERLEAVED = [
    (1, "01:10", "202001"), (2, "01:20", "202001"), (3, "01:30", "202002"), (4, "02:00", "202002"), (5, "01:40", "202002"),
    (6, "01:50", "202003"), (7, "02:10", "202001"), (8, "01:55", "202001"), (9, "03:00", "202001"), (10, "02:20", "202001"),
]


@pytest.mark.parametrize("cuts", [(10,), (5, 10), (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)])
def test_panes_of_interleaved_hours_do_not_depend_on_cuts(spark, scratch, cuts, monkeypatch):
    monkeypatch.setattr(panes, "MOST_PARTS", 1)
    totals = panes.PaneTotals(spark, scratch, rows_per_block=3)
    for batch, (low, high) in enumerate(zip((0, *cuts), cuts)):
        for _ in range(1 + (batch == 1)):  # a replayed micro-batch changes nothing
            totals.add(pane_rows(spark, *INTERLEAVED[low:high]), batch)
    # In feed order the month changes at rows 3, 6 and 7; each is the last of its pane.
    want = {(1, 0, True, "Jan", 2, 2), (1, 0, True, "Feb", 1, 1), (1, 1, True, "Feb", 1, 1), (1, 1, True, "Mar", 1, 1),
            (1, 2, False, "Jan", 1, 1), (2, 0, True, "Feb", 1, 1), (2, 0, True, "Jan", 1, 1), (2, 1, False, "Jan", 1, 1)}
    found = totals.read().select(F.hour("window_start"), "pane", "fired", "month", "questions", "unique_users")
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_the_clock_releases_the_pane_of_a_quiet_key(spark, scratch):
    totals = panes.PaneTotals(spark, scratch)
    totals.add(pane_rows(spark, (1, "01:10", "202001")), 0)
    assert totals.read().count() == 0
    assert totals.read(dt.datetime(2024, 3, 1, 1, 59, tzinfo=dt.timezone.utc)).count() == 0
    row = totals.read(dt.datetime(2024, 3, 1, 2, 0, tzinfo=dt.timezone.utc)).first()
    assert (row["pane"], row["fired"], row["questions"]) == (0, False, 1)


def test_live_report_counts_messages_once_however_cut_and_resumed(spark, small, scratch):
    folder, root = f"{scratch}/topic", f"{scratch}/live"
    paths = split_table(small, "topic_messages", folder, 3, "offset")
    # The last file leaves a gap and brings messages of the first one again.
    pq.write_table(pa.concat_tables([pq.read_table(paths[0]).slice(0, 40), pq.read_table(paths[2]).slice(5)]), paths[2])
    os.utime(paths[2], (time.time(), time.time()))
    os.rename(paths[2], f"{paths[2]}.held")
    archive, lines = feeds.question_archive(spark, small), feeds.question_lines(spark, small)

    def run():
        messages = feeds.stream_topic_messages(spark, folder, "topic_messages-*.parquet", max_files_per_trigger=1)
        return jobs.run_live_report(spark, archive, lines, messages, root)

    run()
    os.rename(f"{paths[2]}.held", paths[2])
    got = run()
    once = spark.read.parquet(f"{folder}/topic_messages-*.parquet").dropDuplicates(["topic", "partition", "offset"])
    columns = ["tag", "creation_month", *tags.TAG_ROW_MEASURES]
    rows = tags.explode_tags(archive, carry=()).select(*columns)
    for raw, keep in ((lines, ("seq",)), (feeds.topic_lines(once), ("offset",))):
        rows = rows.unionByName(tags.explode_tags(parse.parse_questions(raw, keep), carry=()).select(*columns))
    assert same(got, measures.report_from_tag_rows(rows))
    assert same(run(), got)


def test_topic_report_streams_equal_the_batch_report_of_closed_months(spark, small):
    rows = tags.explode_tags(parse.parse_questions(feeds.topic_lines(feeds.topic_messages(spark, small)), ("offset",)), carry=("creation_date",))
    stats = measures.tag_month_stats(rows)
    newest, last = rows.agg(F.max("creation_month"), F.max("creation_date")).first()
    assert same(jobs.tag_month_stream(spark, small), measures.format_report(stats.where(F.col("creation_month") != newest)))
    end = F.add_months(F.to_date(F.concat("creation_month", F.lit("01")), "yyyyMMdd"), 1).cast("timestamp") + F.expr("INTERVAL 7 DAY")
    assert same(jobs.tag_month_stream_grace(spark, small), measures.format_report(stats.where(end <= F.lit(last))))


def test_live_panes_hold_every_tag_row_once(spark, small, scratch):
    totals = jobs.run_live_panes(spark, jobs._file_lines(spark, small), scratch)
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=2)
    want = feed.tag_rows(spark, small).groupBy("tag").count().withColumnRenamed("count", "questions")
    assert same(totals.read(later).groupBy("tag").agg(F.sum("questions").alias("questions")), want)
