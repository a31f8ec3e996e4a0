"""Raw feed lines to typed questions, with a reason for every reject.

A line is valid when, after splitting at commas and dropping trailing empty
fields, at least eight fields remain; the three dates parse (creation is
required, ``NA`` means absent for the other two); the three integers parse
(``NA`` is 0); and no tag is empty.  The first failing rule, in that order,
names the reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import (
    feed_fields,
    split_tag_field,
    strip_ascii_whitespace,
    stripped_instant,
    stripped_int,
)

_QUESTION_FIELDS = [
    "id", "creation_date", "closed_date", "deletion_date",
    "score", "user_id", "answer_count", "tags",
]


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``: the comma split of ``value`` (trailing empties dropped)."""
    return lines.withColumn("_fields", feed_fields("value"))


def _field(i: int):
    return F.get(F.col("_fields"), i)


def classify_lines(lines: DataFrame, keep=("seq", "arrival_ts")) -> DataFrame:
    """Parse every line and attach ``reject_reason`` (null when valid).

    Output: the ``keep`` columns, ``value``, the eight typed question columns
    and ``reject_reason``.  One projection over the scan: no shuffle, and the
    split is computed once per line.
    """
    # A projection of its own: each rule below reads a stripped field several times.
    stripped = with_fields(lines).select(
        *keep,
        "value",
        F.size("_fields").alias("_n"),
        _field(0).alias("id"),
        *[strip_ascii_whitespace(_field(i)).alias(f"_{name}") for i, name in enumerate(_QUESTION_FIELDS[1:7], 1)],
        split_tag_field(_field(7)).alias("tags"),
    )
    typed = stripped.select(
        *keep,
        "value",
        "_n",
        "id",
        *[stripped_instant(f"_{name}").alias(name) for name in ("creation_date", "closed_date", "deletion_date")],
        (F.col("_closed_date") == F.lit("NA")).alias("_closed_absent"),
        (F.col("_deletion_date") == F.lit("NA")).alias("_deletion_absent"),
        *[stripped_int(f"_{name}").alias(name) for name in ("score", "user_id", "answer_count")],
        "tags",
    )
    # A date that is there was parsed, one that is not says so; any other text is wrong.
    dates_ok = F.col("creation_date").isNotNull()
    for name in ("closed", "deletion"):
        dates_ok = dates_ok & (F.col(f"{name}_date").isNotNull() | F.coalesce(f"_{name}_absent", F.lit(False)))
    reason = (
        F.when(F.col("_n") < 8, F.lit("too_few_fields"))
        .when(~dates_ok, F.lit("bad_timestamp"))
        .when(
            F.col("score").isNull() | F.col("user_id").isNull() | F.col("answer_count").isNull(),
            F.lit("bad_integer"),
        )
        .when(F.exists("tags", lambda t: t == F.lit("")), F.lit("empty_tag"))
    )
    # Hand the parsed columns through a one-row generator: a filter on the
    # reject reason then stays above it and tests the parsed values, instead
    # of being pushed down to the raw line with every parse expression
    # inlined into the predicate a second time.
    fields = [c for c in typed.columns if c not in (*keep, "value")]
    parsed = typed.select(*keep, "value", F.inline(F.array(F.struct(*fields))))
    return parsed.withColumn("reject_reason", reason).drop("_n", "_closed_absent", "_deletion_absent")


def valid_questions(classified: DataFrame, keep=("seq", "arrival_ts")) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()).select(*keep, *_QUESTION_FIELDS)


def rejected_lines(classified: DataFrame, keep=("seq",)) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *keep, "value", "reject_reason"
    )


def parse_questions(lines: DataFrame, keep=("seq", "arrival_ts")) -> DataFrame:
    """Typed questions of the valid lines; invalid lines give no row."""
    return valid_questions(classify_lines(lines, keep), keep)


def reject_malformed(lines: DataFrame, keep=("seq",)) -> DataFrame:
    """The invalid lines, raw value unchanged, with the first reason that applies."""
    return rejected_lines(classify_lines(lines, keep), keep)


def strict_parse(lines: DataFrame, keep=("seq", "arrival_ts")) -> DataFrame:
    """As :func:`parse_questions`, but any invalid line fails the call.

    All lines are examined before a row is returned, so whatever the caller
    then filters, limits or leaves out of the result can't skip the check.
    """
    classified = classify_lines(lines, keep)
    bad = F.struct(*keep, "reject_reason", "value")
    first = rejected_lines(classified, keep).agg(F.min(bad).alias("bad")).first().bad
    if first is not None:
        raise ValueError(f"malformed feed line: {first.asDict()}")
    return valid_questions(classified, keep)
