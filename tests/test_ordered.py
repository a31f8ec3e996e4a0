"""Ordered jobs against plain pandas computations over the same rows.

The jobs cut the feed order into blocks so that no key lands in one task;
tiny blocks here put many block edges inside every key and hour.
"""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagpulse.operators import ordered
from tagpulse.operators import panes as operators
from tagpulse.plans import feed, panes
from tagpulse.sources import feeds


@pytest.fixture(scope="module")
def tag_rows(spark, small):
    rows = feed.tag_rows(spark, small).select(
        "seq", "tag_pos", "tag_initial", "tag", "creation_month", "arrival_ts", "closed",
        "time_to_close_ms", "score", "user_id", "answer_count",
    )
    pdf = rows.toPandas()
    pdf["window_start"] = pd.to_datetime(pdf["arrival_ts"]).dt.floor("h")
    return pdf.sort_values(["seq", "tag_pos"]).reset_index(drop=True)


def brute_panes(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    out = []
    for _, g in pdf.groupby(key, sort=False):
        g = g.sort_values(["seq", "tag_pos"]).copy()
        prev = g["creation_month"].shift(1)
        g["month_changed"] = prev.notna() & (prev != g["creation_month"])
        flag = g["month_changed"].astype(int)
        g["pane"] = flag.groupby(g["window_start"]).cumsum() - flag
        total = flag.groupby(g["window_start"]).transform("sum")
        g["fired"] = g["pane"] < total
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("block", [7, 100, 10_000_000])
def test_month_changes_any_block_size(spark, small, tag_rows, block):
    got = panes.month_changes(spark, small, lines_per_block=block).toPandas()
    want = brute_panes(tag_rows, "tag_initial")
    merged = want.merge(got, on=["seq", "tag_pos"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged["month_changed"] == merged["month_changed_got"]).all()


@pytest.mark.parametrize("block", [5, 60])
def test_panes_any_block_size(spark, small, tag_rows, block):
    got = panes.feed_panes(spark, small, lines_per_block=block).toPandas()
    b = brute_panes(tag_rows, "tag_initial")
    want = b.groupby(["tag_initial", "window_start", "pane", "fired", "tag", "creation_month"]).agg(
        questions=("seq", "size"), closed_questions=("closed", "sum"), total_score=("score", "sum"),
        unique_users=("user_id", "nunique"), answer_count=("answer_count", "sum"),
    ).reset_index()
    got["window_start"] = pd.to_datetime(got["window_start"]).dt.tz_localize(None) \
        if getattr(got["window_start"].dt, "tz", None) else pd.to_datetime(got["window_start"])
    want["window_start"] = pd.to_datetime(want["window_start"]).dt.tz_localize(None) \
        if getattr(want["window_start"].dt, "tz", None) else pd.to_datetime(want["window_start"])
    cols = ["tag_initial", "window_start", "pane", "fired", "tag", "creation_month",
            "questions", "closed_questions", "total_score", "unique_users", "answer_count"]
    g = got[cols].astype(str).sort_values(cols).reset_index(drop=True)
    w = want[cols].astype(str).sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w)


def test_panes_are_assigned_without_another_aggregate_over_all_rows(spark, small):
    rows = feed.tag_rows(spark, small)
    blocks = ordered.blocks_for(feeds.question_lines(spark, small), "seq", 60)
    assigned = operators.assign_panes(rows, ["tag"], panes.FEED_ORDER, "arrival_ts", blocks)
    assert "Aggregate" not in assigned._jdf.queryExecution().optimizedPlan().toString()
    assert not {"seq", "tag_pos", "arrival_ts"} & {*assigned.columns}


def test_fired_and_unfired_panes_add_up_to_the_totals(spark, small):
    allp = panes.feed_panes(spark, small)
    sums = allp.groupBy("tag", "creation_month").agg(
        F.sum("questions").alias("questions"), F.sum("total_score").alias("total_score"),
        F.sum("answer_count").alias("answer_count"), F.sum("closed_questions").alias("closed_questions"),
    )
    stats = feed.tag_month_stats(spark, small).select(*sums.columns)
    assert sums.exceptAll(stats).count() == 0 and stats.exceptAll(sums).count() == 0


def test_approx_unique_users_error_bound(spark, small):
    approx = {(r.tag, r.creation_month): r.unique_users for r in feed.approx_unique_users(spark, small).collect()}
    exact = {(r.tag, r.creation_month): r.unique_users for r in feed.unique_users(spark, small).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a >= 1
        assert abs(a - e) <= (1 if e < 10 else 0.1 * e)
