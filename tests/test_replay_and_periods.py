"""History as messages, and distinct users from stored sketches."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.operators import parse
from tagpulse.plans import feed, periods, replay
from tagpulse.sources import feeds, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_messages_parse_back_to_the_archive(spark, data_root, scratch, folder):
    archive = feeds.question_archive(spark, f"{data_root}/{folder}")
    messages = replay.run_archive_replay(archive, f"{scratch}/m", f"{scratch}/q")
    fit = archive.exceptAll(tables.VersionedTable(spark, f"{scratch}/q").read().select(*archive.columns))
    assert messages.count() == fit.count() > 0
    back = parse.parse_questions(messages.select(F.decode("value", "UTF-8").alias("value")), keep=())
    dates = {c: F.unix_millis(c) for c in ("creation_date", "closed_date", "deletion_date")}
    full = fit.fillna(0, ["score", "user_id", "answer_count"]).where("creation_date is not null")
    assert back.withColumns(dates).exceptAll(full.withColumns(dates)).count() == 0 == full.withColumns(dates).exceptAll(back.withColumns(dates)).count()


def test_rows_that_no_line_can_carry(spark, scratch):
    one = lambda id, tags, created="2020-01-31T23:59:59.1239Z": (id, created, None, None, -3, 0, 2, tags)  # made up
    rows = [one("1", ["a", " É"]), one("2", []), one("1,5", ["a"]), one("3", ["a", ""]), one("4", ["x|y"]), one("5", [None]), one("6", ["a,b"])]
    rows.append(one("7", ["a"], "2019-05-01T00:00:00Z"))
    types = {f.name: f.dataType.simpleString() for f in schemas.QUESTIONS}
    text = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if t == 'timestamp' else t}" for c, t in types.items()))
    questions = text.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
    messages = replay.run_archive_replay(questions, f"{scratch}/m", f"{scratch}/q")
    assert [(bytes(r["key"]).decode(), bytes(r["value"]).decode()) for r in messages.collect()] == [
        ("7", "7,2019-05-01T00:00:00.000Z,NA,NA,-3,0,2,a"),
        ("1", "1,2020-01-31T23:59:59.123Z,NA,NA,-3,0,2,a| É"),
        ("2", "2,2020-01-31T23:59:59.123Z,NA,NA,-3,0,2,|"),
    ]
    assert {r["id"] for r in tables.VersionedTable(spark, f"{scratch}/q").read().collect()} == {"1,5", "3", "4", "5", "6"}


def test_users_by_period_are_near_the_exact_counts(spark, small, scratch):
    rows = feed.tag_rows(spark, small)
    exact = defaultdict(set)
    for tag, month, user in rows.select("tag", "creation_month", "user_id").collect():
        quarter = f"{month[:4]}Q{(int(month[4:]) + 2) // 3}"
        for key in (("month", month), ("quarter", quarter), ("year", month[:4])):
            exact[tag, *key].add(user)
            exact[None, *key].add(user)
    sketches = periods.user_sketches(spark, scratch)
    for low, high in ((None, "201506"), ("201506", None), ("201506", None)):
        periods.add_users(sketches, rows.where((F.lit(low is None) | (F.col("creation_month") >= low)) & (F.lit(high is None) | (F.col("creation_month") < high))))
    found = {(r.tag, r.period_type, r.period): r.unique_users for r in periods.users_by_period(sketches.read()).collect()}
    assert found.keys() == exact.keys()
    for key, users in exact.items():
        assert abs(found[key] - len(users)) <= max(1, 0.1 * len(users)), key


def test_a_later_batch_leaves_other_sketches_alone(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "tag string, creation_month string, user_id int")
    sketches = periods.user_sketches(spark, scratch)
    periods.add_users(sketches, rows(*[(f"t{i}", "202001", 1) for i in range(50)]))
    before = sketches.folders()
    periods.add_users(sketches, rows(("t3", "202001", 2)))
    assert sum(before[b] != parts for b, parts in sketches.folders().items()) == 1
    assert periods.users_by_period(sketches.read()).where("tag = 't3' and period_type = 'year'").first()["unique_users"] == 2
