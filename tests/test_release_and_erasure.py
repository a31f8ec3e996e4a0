"""Audited publishing of the report, and erasing askers from every stored source."""

import datetime as dt

import pytest

from tagpulse import schemas
from tagpulse.operators import measures, parse, tags
from tagpulse.plans import erasure, feed, release, report
from tagpulse.sources import feeds, tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_report_is_published_only_if_it_passes(spark, small, scratch):
    published = tables.VersionedTable(spark, f"{scratch}/published", schemas.REPORT)
    published.write(feeds.report_history(spark, small))
    before = rows_of(published.read())
    run = lambda **limits: {
        r.check_name: r for r in release.run_release(spark, small, published, f"{scratch}/new", f"{scratch}/rejects", limits).collect()
    }
    checks = run(lost_keys=-1)  # nothing passes this
    assert not checks["lost_keys"].passed and rows_of(published.read()) == before
    candidate = rows_of(tables.VersionedTable(spark, f"{scratch}/new").read())
    assert candidate == rows_of(report.full_history_totals(spark, small))

    old, new = {}, {r[:3]: r[3] for r in candidate}
    for r in before:
        old[r[:3]] = max(r[3], old.get(r[:3], 0))
    common = old.keys() & new.keys()
    assert checks["lost_keys"].value == pytest.approx(len(old.keys() - new.keys()) / len(old))
    assert checks["shrunken_keys"].value == pytest.approx(sum(new[k] < old[k] for k in common) / len(common))
    texts = [feeds.question_lines(spark, small), feeds.topic_lines(feeds.topic_messages(spark, small)).withColumnRenamed("offset", "seq")]
    rejected = sum(parse.reject_malformed(t).count() for t in texts)
    assert checks["reject_share"].value == pytest.approx(rejected / sum(t.count() for t in texts))

    assert all(r.passed for r in run(reject_share=1, lost_keys=1, shrunken_keys=1).values())
    assert rows_of(published.read()) == candidate


def test_shares_of_nothing_are_zero(spark):
    none = spark.createDataFrame([], schemas.REPORT)
    assert release.compare_reports(none, none).first() == (0.0, 0.0)


# Lines made up for the test, before and after erasing users 1 and 2.
LINES = [
    ("a,2019-01-01,NA,NA,5,1,0,x", "a,2019-01-01,NA,NA,5,NA,0,x"),
    ("b,2019-01-01,NA,NA,1, +0 2\t,1,x|1,,\r", "b,2019-01-01,NA,NA,1,NA,1,x|1,,\r"),
    ("c,,\n,,,01", "c,,\n,,,NA"),
    ("1,1,1,1,1,11,1,1", None), ("1,2,1", None), ("", None), ("d,,,,,NA,1", None), ("e,,,,,-1,1", None), ("f,,,,,1 ,1", None),
]


def test_users_are_erased_and_all_else_stays(spark):
    at = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame([(i, at, old) for i, (old, _) in enumerate(LINES)], "seq long, arrival_ts timestamp, value string")
    once = erasure.erase_from_lines(lines, [1, 2])
    assert [(r.value, r.erased) for r in once.orderBy("seq").collect()] == [(new or old, new is not None) for old, new in LINES]
    assert erasure.erase_from_lines(once.drop("erased"), [1, 2]).where("erased").count() == 0
    odd = b"\xff\xc3,,\xa0,,,"
    values = [bytearray(odd + b"1,\xfe"), bytearray(odd + b"3,\xfe"), None]
    messages = spark.createDataFrame([(v,) for v in values], "value binary")
    found = [r.value and bytes(r.value) for r in erasure.erase_from_messages(messages, [1, 2]).collect()]
    assert found == [odd + b"NA,\xfe", odd + b"3,\xfe", None]
    with pytest.raises(ValueError):
        erasure.erase_from_lines(lines, [0])


def test_only_distinct_users_of_the_report_change(spark, small, scratch):
    users = [r.user_id for r in feed.questions(spark, small).where("user_id <> 0").select("user_id").distinct().limit(20).collect()]
    sources = feeds.question_lines(spark, small), feeds.topic_messages(spark, small), feeds.question_archive(spark, small)
    lines = erasure.run_erasure(spark, *sources, scratch, users)
    assert lines.where("erased").count() >= len(users)
    after = parse.parse_questions(lines)
    assert after.where(after.user_id.isin(users)).count() == 0
    report_rows = lambda q: rows_of(measures.report_from_tag_rows(tags.explode_tags(q)).drop("unique_users"))
    assert report_rows(after) == report_rows(feed.questions(spark, small))
    archive = tables.VersionedTable(spark, f"{scratch}/question_archive").read()
    assert archive.where(archive.user_id.isin(users)).count() == 0 and archive.count() == sources[2].count()
