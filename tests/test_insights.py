"""Analyses against plain Python over the parsed questions of the smallest tables."""

import math
from collections import Counter, defaultdict

import pytest

from tagpulse.plans import analysis, report
from tagpulse.sources import feeds


@pytest.fixture(scope="module")
def latest(spark, small):
    return analysis.question_latest(spark, small).collect()


def ym(t):
    return f"{t:%Y%m}"


def test_report_latest_vs_rebuild(spark, small):
    names = ["questions", "closed_questions", "total_time_closing", "total_score", "unique_users", "answer_count"]
    stored, rebuilt = defaultdict(list), {}
    for r in feeds.report_history(spark, small).collect():
        stored[r.tag, r.month, r.year].append(tuple(r[n] for n in names))
    for r in report.full_history_totals(spark, small).collect():
        rebuilt[r.tag, r.month, r.year] = tuple(r[n] for n in names)
    rows = {(r.tag, r.month, r.year): r for r in report.report_latest_vs_rebuild(spark, small).collect()}
    assert rows.keys() == stored.keys() | rebuilt.keys()
    for key, r in rows.items():
        old, new = max(stored[key], default=None), rebuilt.get(key)
        assert tuple(r[f"stored_{n}"] for n in names) == (old or (None,) * 6)
        assert tuple(r[f"rebuilt_{n}"] for n in names) == (new or (None,) * 6)
        assert r.differing == ([n for n, a, b in zip(names, old, new) if a != b] if old and new else None)
        assert tuple(r[f"diff_{n}"] for n in names) == (tuple(b - a for a, b in zip(old, new)) if old and new else (None,) * 6)
