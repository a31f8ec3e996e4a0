"""Table jobs: commits, reruns, replays, merges in batches, layouts."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse import schemas
from tagpulse.plans import analysis, feed, report
from tagpulse.sources import feeds, tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def seq_cuts(lines, parts):
    seqs = sorted(r.seq for r in lines.select("seq").collect())
    step = -(-len(seqs) // parts)
    return [seqs[min(len(seqs) - 1, (i + 1) * step - 1)] for i in range(parts)]


def test_failed_commit_keeps_the_old_version(spark, scratch):
    table = tables.VersionedTable(spark, f"{scratch}/t", schemas.REPORT)
    table.create_if_absent()
    history = spark.createDataFrame([("a", "Jan", "2020", 1, 0, 0, 0, 1, 0)], schemas.REPORT)
    table.commit(history)
    failing = history.withColumn("questions", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception):
        table.commit(failing)
    assert same(table.read(), history)
    assert table.version() == 2


def test_insert_unique_twice_changes_nothing(spark, small, scratch):
    table = tables.VersionedTable(spark, f"{scratch}/t", schemas.REPORT)
    table.create_if_absent()
    batch = feeds.report_history(spark, small)
    once = table.commit(tables.insert_unique(table.read(), batch))
    assert same(once, batch.distinct())
    twice = table.commit(tables.insert_unique(table.read(), batch))
    assert same(twice, once)


def test_insert_unique_with_a_narrower_key(spark, small):
    batch = feeds.report_history(spark, small)
    out = tables.insert_unique(batch.limit(0), batch, key=schemas.REPORT_KEY)
    assert out.count() == batch.select(*schemas.REPORT_KEY).distinct().count()


def test_upsert_rerun_changes_nothing(spark, small, scratch):
    target = report.report_by_key(spark, f"{scratch}/t")
    target.add(feeds.report_history(spark, small), lambda stored, batch: batch)
    lines = feeds.question_lines(spark, small)
    first = report.run_upsert(target, lines, f"{scratch}/q")
    second = report.run_upsert(target, lines, f"{scratch}/q")
    assert same(first, second)
    keys = feed.format_report(spark, small).select(*schemas.REPORT_KEY)
    assert first.join(keys, schemas.REPORT_KEY).groupBy(*schemas.REPORT_KEY).count().where("count > 1").count() == 0
    assert not glob.glob(f"{scratch}/q/_parsed*")


def test_merges_write_touched_buckets_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "MOST_PARTS", 3)
    table = tables.BucketedTable(spark, f"{scratch}/t", T.StructType.fromDDL("k INT, v STRING"), ["k"], buckets=8)
    rows = lambda *r: spark.createDataFrame(r, "k INT, v STRING")
    table.add(rows(*[(i, "old") for i in range(100)]), lambda stored, batch: batch)
    before = table.folders()
    table.replace(rows((7, "new")), lambda stored, batch: tables.upsert_by_key(stored, batch, ["k"]))
    after = table.folders()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert {tuple(r) for r in table.read().collect()} == {(i, "new" if i == 7 else "old") for i in range(100)}
    for i in range(5):
        table.add(rows((7, "new"), (200 + i, "more"), (200 + i, "more")), tables.rows_not_stored)
    assert max(map(len, table.folders().values())) <= 3
    assert table.read().count() == 105 and table.read().where("v = 'more'").count() == 5


def test_backfill_merge_replay_adds_nothing(spark, small, scratch):
    target = report.report_by_key(spark, f"{scratch}/t")
    target.add(feeds.report_history(spark, small), lambda stored, batch: batch)
    batch = feed.format_report(spark, small)
    first = target.add(batch, tables.rows_not_stored)
    second = target.add(batch, tables.rows_not_stored)
    assert same(first, second)


def test_backfill_rerun_gives_the_same_table(spark, small, scratch):
    lines = feeds.question_lines(spark, small)
    first = report.run_backfill(spark, lines, f"{scratch}/r", f"{scratch}/q")
    second = report.run_backfill(spark, lines, f"{scratch}/r", f"{scratch}/q")
    assert same(first, second)
    assert same(tables.VersionedTable(spark, f"{scratch}/q").read(), feed.reject_malformed(spark, small))


@pytest.mark.parametrize("runs", [1, 3, 5])
def test_incremental_backfill_equals_one_backfill(spark, small, scratch, runs):
    lines = feeds.question_lines(spark, small)
    out = None
    for cut in seq_cuts(lines, runs):
        out = report.run_incremental_backfill(spark, lines.where(F.col("seq") <= cut), f"{scratch}/inc")
    assert same(out, feed.format_report(spark, small))


def test_incremental_backfill_reads_each_line_once(spark, small, scratch):
    lines = feeds.question_lines(spark, small)
    texts_read = spark.sparkContext.accumulator(0)

    def read(text):
        texts_read.add(1)
        return text

    counted = lines.withColumn("value", F.udf(read)("value"))
    for cut in seq_cuts(lines, 2):
        report.run_incremental_backfill(spark, counted.where(F.col("seq") <= cut), f"{scratch}/inc")
    assert texts_read.value == lines.count()
    assert sorted(os.listdir(f"{scratch}/inc")) == ["quarantine", "report", "stats", "users"]


def test_incremental_backfill_rerun_and_failure_leave_no_trace(spark, small, scratch):
    lines = feeds.question_lines(spark, small)
    first_cut, _ = seq_cuts(lines, 2)
    root = f"{scratch}/inc"
    report.run_incremental_backfill(spark, lines.where(F.col("seq") <= first_cut), root)
    before = tables.VersionedTable(spark, f"{root}/report", schemas.REPORT)
    version, meta = before.version(), before.meta()
    # Rerunning with no new lines changes nothing.
    report.run_incremental_backfill(spark, lines.where(F.col("seq") <= first_cut), root)
    assert before.version() == version
    # A run that fails midway commits nothing.
    broken = lines.withColumn("value", F.when(F.col("seq") > first_cut, F.raise_error(F.lit("made-up failure")))
                              .otherwise(F.col("value")))
    with pytest.raises(Exception):
        report.run_incremental_backfill(spark, broken, root)
    assert before.version() == version and before.meta() == meta
    out = report.run_incremental_backfill(spark, lines, root)
    assert same(out, feed.format_report(spark, small))


@pytest.mark.parametrize("run, whole", [
    (report.run_question_latest, analysis.question_latest), (report.run_question_versions, report.question_versions),
])
def test_question_tables_in_batches_and_replay(spark, small, scratch, run, whole):
    lines = feeds.question_lines(spark, small)
    low, out = None, None
    for cut in seq_cuts(lines, 3):
        batch = lines.where(F.col("seq") <= cut) if low is None else lines.where((F.col("seq") > low) & (F.col("seq") <= cut))
        out = run(spark, batch, f"{scratch}/t")
        if low is not None:
            # A replayed batch changes nothing.
            again = run(spark, batch, f"{scratch}/t")
            assert same(again, out)
        low = cut
    assert same(out, whole(spark, small))


def test_values_that_return_open_a_version_again(spark, scratch):
    line = "q,2020-01-01,NA,NA,{},5,0,a"  # made up
    lines = spark.createDataFrame([(i, line.format(s)) for i, s in enumerate((1, 1, 2, 1, 1, 3))], "seq long, value string")
    lines = lines.withColumn("arrival_ts", F.timestamp_seconds("seq"))
    for low in range(0, 6, 2):
        out = report.run_question_versions(spark, lines.where(F.col("seq").between(low, low + 1)), scratch)
    found = out.orderBy("version").select("version", "score", "first_seq", "lines", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 0, 2, 0, 2), (2, 2, 2, 1, 2, 3), (3, 1, 3, 2, 3, 5), (4, 3, 5, 1, 5, None)]


def test_table_layout_files_hold_sorted_tag_ranges(spark, small, scratch):
    location = f"{scratch}/layout"
    tables.create_table(spark, "report_layout_test", schemas.REPORT, location, bucket_column="tag", buckets=3)
    assert not tables.create_table(spark, "report_layout_test", schemas.REPORT, location, "tag", 3)
    tables.write_range_laid(feeds.report_history(spark, small), "report_layout_test", "tag")
    assert same(spark.table("report_layout_test"), feeds.report_history(spark, small))
    files = glob.glob(f"{location}/*.parquet")
    assert files
    buckets = {f.rsplit("_", 1)[-1].split(".")[0] for f in files}
    assert len(buckets) <= 3
    for f in files:
        tags = pq.read_table(f, columns=["tag"]).column("tag").to_pylist()
        assert tags == sorted(tags, key=lambda t: t.encode("utf-8"))


def test_partitioned_write_rerun_and_partitions(spark, small, scratch):
    lines = feeds.question_lines(spark, small)
    first = report.run_partitioned_write(spark, lines, f"{scratch}/q", f"{scratch}/bad")
    second = report.run_partitioned_write(spark, lines, f"{scratch}/q", f"{scratch}/bad")
    assert same(first, second)
    data = tables.VersionedTable(spark, f"{scratch}/q").meta()["data"]
    months = {p.rsplit("=", 1)[-1] for p in glob.glob(data.replace("file:", "") + "/creation_month=*")}
    assert months == {r[0] for r in first.select("creation_month").distinct().collect()}
