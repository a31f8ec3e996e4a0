"""Repaired rejects against hand-made lines, the tag hierarchy against plain Python."""

import datetime as dt
from collections import Counter

from tagpulse.operators import forest
from tagpulse.plans import feed, repair

# Feed lines made up for the test: text, and the repairs that it needs (None: it stays rejected or was valid).
LINES = [
    ("1,2019-01-02T03:04:05Z,NA,NA,1,2,3,a|b", None),
    ("2,2019-01-02 03:04:05Z,NA,NA,1,2,3,a|b", ["date_separator"]),
    ("3, 2019-01-0 2 \t03:04:05Z,, ,1,2,3,a", ["date_separator", "empty_date"]),
    ("4,2019-01-02T03:04:05Z,NA,2019-01-03 00:00:00,1\u00a0000,\u00a02,3,|a||b", ["date_separator", "no_break_space", "empty_tag"]),
    ("5,2019-01-02T03:04:05Z,,NA,1,2,3,a,,more", ["empty_date"]),
    ("6,2019-01-02T03:04:05Z,NA,NA,1,2,3,,more", ["empty_tag"]),
    ("7,2019-01-02T03:04:05Z,NA,NA,1,2,3,", None),  # too few fields
    ("8,2019-02-30 03:04:05Z,NA,NA,1,2,3,a", None),  # no such day
    ("9,,NA,NA,1,2,3,a", None),  # a creation date can't be absent
    ("10,2019-01-02T03:04:05Z,NA,NA,\u00a0,2,3,a", None),
    ("11,2019-01-0203:04:05Z,NA,NA,1,2,3,a", None),  # nothing parts day and time
    ("12,2019-01-02T03:04:05Z,\u00a0,NA,1,2,3,a", None),  # repaired in numbers only
    ("13,2019-01-02T03:04:05Z, ,NA,1,2,3,a", ["empty_date"]),
    ("", None),
]


def test_rejects_are_repaired(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame([(i, at, text) for i, (text, _) in enumerate(LINES)], "seq long, arrival_ts timestamp, value string")
    for _ in range(2):  # a second run adds nothing
        out = {r.seq: r for r in repair.run_reject_repair(spark, lines, f"{scratch}/good", f"{scratch}/rest").collect()}
        rest = spark.read.parquet(*[f for b in repair.tables.BucketedTable(
            spark, f"{scratch}/rest", None, ["seq"]).folders().values() for f in b]).collect()
        assert {i: r.repairs for i, r in out.items()} == {i: names for i, (_, names) in enumerate(LINES) if names}
        assert sorted((r.seq, r.value) for r in rest) == [(i, text) for i, (text, names) in enumerate(LINES) if not names and i]
    assert out[3].score == 1000 and out[3].user_id == 2 and out[3].tags == ["a", "b"] and out[3].reject_reason == "bad_timestamp"
    assert out[2].closed_date is None and out[2].creation_date == out[1].creation_date
    assert out[5].tags == [] and out[5].reject_reason == "empty_tag"


def test_repaired_and_other_rejects_are_all_rejects(spark, small):
    good, rest = repair.repair_rejects(feed.lines(spark, small))
    want = sorted((r.seq, r.reject_reason) for r in feed.reject_malformed(spark, small).collect())
    found = [(r.seq, r.reject_reason) for df in (good, rest) for r in df.select("seq", "reject_reason").collect()]
    assert sorted(found) == want and good.count() > 0 and good.where("size(repairs) = 0").count() == 0


def test_ancestry_of_a_long_chain_and_a_star(spark):
    parents = {f"c{i}": f"c{i - 1}" if i else None for i in range(21)} | {f"s{i}": "c3" for i in range(5)} | {"alone": None}
    nodes = spark.createDataFrame(list(parents.items()), "node string, parent string")
    rows = {r.node: (r.root, r.depth, r.below) for r in forest.ancestry(nodes, "node").collect()}
    assert rows == ancestors(parents)


def ancestors(parents):
    below, way = Counter(), {}
    for node in parents:
        steps, top = 0, node
        while parents[top] is not None:
            top, steps = parents[top], steps + 1
            below[top] += 1
        way[node] = top, steps
    return {node: (*way[node], below[node]) for node in parents}
