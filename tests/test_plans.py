"""Physical plans: pruned scans, pushed filters, no Python in batch jobs."""

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import  feed
from tagpulse.sources import feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_the_line_text(spark, small):
    plan = plan_of(feed.format_report(spark, small))
    assert "ReadSchema: struct<value:string>" in plan


def test_new_lines_filter_reaches_the_scan(spark, small):
    lines = feeds.question_lines(spark, small).where(F.col("seq") > F.lit(5))
    plan = plan_of(feed.parse.parse_questions(lines))
    assert "PushedFilters: [IsNotNull(seq), GreaterThan(seq,5)]" in plan


def test_validity_filter_does_not_repeat_the_parse(spark, small):
    plan = plan_of(feed.parse_questions(spark, small))
    # The filter sits above the generator that hands over the parsed columns.
    assert "Generate inline" in plan
    filters = [line for line in plan.splitlines() if "Filter" in line and "rlike" in line.lower()]
    assert not filters


def test_measures_aggregate_partially_before_the_shuffle(spark, small):
    plan = plan_of(feed.tag_month_stats(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan
