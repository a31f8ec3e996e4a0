"""Line rules on hand-made feed lines, one per rule (all lines are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse import schemas
from tagpulse.functions import whole_days
from tagpulse.operators import measures, parse, tags

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

LINES = [
    (1, "1,2015-03-04T05:06:07Z,NA,NA,5,10,2,sql|java", None),
    (2, "2, 2015-03-04 T05:06:07.123456+05:30 ,NA,NA, +7 , N A ,0,sql|", None),
    (3, "3,2015-03-04,2015-03-05,NA,1,1,1,|", None),
    (4, "4,2015-02-30T00:00:00Z,NA,NA,1,1,1,a", "bad_timestamp"),
    (5, "5,2015-03-04T05:06:07Z,,NA,1,1,1,a", "bad_timestamp"),
    (6, "6,2015-03-04T05:06:07Z,NA,NA,1.5,1,1,a", "bad_integer"),
    (7, "7,2015-03-04T05:06:07Z,NA,NA,1,2147483648,1,a", "bad_integer"),
    (8, "8,2015-03-04T05:06:07Z,NA,NA,1\u00a02,1,1,a", "bad_integer"),
    (9, "9,2015-03-04T05:06:07Z,NA,NA,1,1,1,a||b", "empty_tag"),
    (10, "id,creation_date,closed_date,deletion_date,score,user_id,answer_count,tags", "bad_timestamp"),
    (11, "11,2015-03-04T05:06:07Z,NA", "too_few_fields"),
    (12, "", "too_few_fields"),
    (13, "13,2015-03-04T05:06:07Z,NA,NA,1,1,1,a,extra\r", None),
    (14, "14,2015-03-04T05:06:07Z,NA,NA,1,1,1,a\r", None),
    (15, "15,2015-W10-1T00:00:00Z,NA,NA,1,1,1,a", "bad_timestamp"),
    (16, "16,2015-03-04T05:06:07Z,NA,junk,1,1,1,a", "bad_timestamp"),
    (17, "17,2015-03-04T05:06:07Z,NA,NA,NA,NA,NA,a,,,", None),
    (18, "18,2015-03-04T05:06:07Z,NA,NA,1,1,1,,,", "too_few_fields"),
    (19, "19,2015-03-04T05:06:07Z,2015-03-01T00:00:00Z,NA,-3,4,1,a", None),
    (20, "20,2015-03-04T05:06:07Z,NA,NA,-2147483648,1,1,a", None),
    (21, "21,2015-03-04T25:06:07Z,NA,NA,1,1,1,a", "bad_timestamp"),
    (22, "22,10:00:00,NA,NA,1,1,1,a", "bad_timestamp"),
    (23, "23,2015-03-04T05:06:07Z,NA,NA,1,1,1,été| Sql", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    from tagpulse.session import use_utc

    use_utc(spark)
    rows = [(seq, T0 + dt.timedelta(minutes=seq), value) for seq, value, _ in LINES]
    return spark.createDataFrame(rows, schemas.LINES)


def test_every_line_is_valid_or_rejected_once(lines):
    valid = {r.seq for r in parse.parse_questions(lines).collect()}
    rejected = {r.seq: r.reject_reason for r in parse.reject_malformed(lines).collect()}
    assert not valid & set(rejected)
    assert valid | set(rejected) == {seq for seq, _, _ in LINES}
    assert rejected == {seq: reason for seq, _, reason in LINES if reason}


def test_rejects_keep_the_raw_value(lines):
    got = {r.seq: r.value for r in parse.reject_malformed(lines).collect()}
    want = {seq: value for seq, value, reason in LINES if reason}
    assert got == want


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_typed_values(lines):
    q = {r.seq: r for r in parse.parse_questions(lines).collect()}
    assert q[1].tags == ["sql", "java"] and q[1].score == 5 and q[1].user_id == 10
    assert q[1].closed_date is None and q[1].deletion_date is None
    # Offset applied, fraction cut to the millisecond, white space removed.
    assert naive(q[2].creation_date) == dt.datetime(2015, 3, 3, 23, 36, 7, 123000)
    assert (q[2].score, q[2].user_id, q[2].answer_count) == (7, 0, 0)
    assert q[2].tags == ["sql"]
    assert naive(q[3].creation_date) == dt.datetime(2015, 3, 4)
    assert q[3].tags == []
    assert q[13].tags == ["a"]
    assert q[14].tags == ["a\r"]
    assert (q[17].score, q[17].user_id, q[17].answer_count) == (0, 0, 0)
    assert q[20].score == -2147483648
    assert q[23].tags == ["été", " Sql"]


def test_strict_parse_fails_on_a_malformed_line(lines):
    with pytest.raises(Exception, match="malformed feed line"):
        parse.strict_parse(lines).select("seq").collect()


def test_strict_parse_examines_lines_that_the_caller_leaves_out(lines):
    for use in (lambda: parse.strict_parse(lines).where("seq = 1").collect(), lambda: parse.strict_parse(lines).limit(1).collect()):
        with pytest.raises(ValueError, match="malformed feed line"):
            use()


def test_separators_before_a_final_carriage_return(spark):
    """Made-up lines whose last field ends in a carriage return."""
    start = "1,2015-01-01,NA,NA,1,2,3,"
    cases = {"a|\r": ["a", "\r"], "|\r": None, "a,\r": ["a"], "a\r": ["a\r"], "a||": ["a"]}
    table = spark.createDataFrame([(start + end,) for end in cases], "value STRING")
    found = {r.value.removeprefix(start): r.tags for r in parse.parse_questions(table, keep=("value",)).select("value", "tags").collect()}
    assert found == {end: tags for end, tags in cases.items() if tags}


def test_fractions_of_any_length(spark):
    dates = ["2015-01-01T00:00:00.1234567891234Z", "2015-01-01T00:00:00.123Z"]
    table = spark.createDataFrame([(f"1,{d},NA,NA,1,2,3,a",) for d in dates], "value STRING")
    assert {r[0] for r in parse.parse_questions(table, keep=()).selectExpr("unix_millis(creation_date)").collect()} == {1420070400123}


def test_strict_parse_passes_clean_lines(lines):
    clean = lines.where(F.col("seq").isin(1, 2, 3, 19))
    assert parse.strict_parse(clean).count() == 4


def test_tag_rows(lines):
    rows = tags.explode_tags(parse.parse_questions(lines)).collect()
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r.seq, []).append((r.tag_pos, r.tag, r.tag_initial))
    assert sorted(by_seq[1]) == [(0, "sql", "s"), (1, "java", "j")]
    assert 3 not in by_seq
    assert sorted(by_seq[23]) == [(0, "été", "é"), (1, " Sql", " ")]
    r19 = [r for r in rows if r.seq == 19][0]
    assert r19.closed and r19.time_to_close_ms < 0 and r19.creation_month == "201503"


def test_whole_days_truncate_after_summing(spark):
    day = 86_400_000
    df = spark.createDataFrame([(-3 * day // 2,), (18 * 3_600_000 * 2,), (day - 1,)], "ms BIGINT")
    assert [r[0] for r in df.select(whole_days("ms")).collect()] == [-1, 1, 0]


def test_report_counts_repeated_tags_and_na_users(spark, lines):
    extra = spark.createDataFrame(
        [(100, T0, "100,2015-03-10T00:00:00Z,2015-03-10T18:00:00Z,NA,1,NA,1,sql|sql"),
         (101, T0, "101,2015-03-11T00:00:00Z,2015-03-11T18:00:00Z,NA,2,0,3,sql")],
        schemas.LINES,
    )
    rows = tags.explode_tags(parse.parse_questions(extra))
    report = measures.report_from_tag_rows(rows).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.tag, r.month, r.year) == ("sql", "Mar", "2015")
    assert (r.questions, r.closed_questions, r.total_time_closing) == (3, 3, 2)
    assert (r.total_score, r.unique_users, r.answer_count) == (4, 1, 5)


def test_each_field_is_stripped_once(lines):
    plan = parse.parse_questions(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("x0B") == 6
