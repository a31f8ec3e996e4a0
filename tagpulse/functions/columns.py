"""Column expressions for the question feed.

A raw line is ``id,creation_date,closed_date,deletion_date,score,user_id,
answer_count,tag1|tag2|...``: no quoting, ``NA`` for a missing value, and
white space allowed inside numbers and dates.  The rules here follow the
behaviour of a Java ``String.split`` / ``Integer.parseInt`` / ISO-8601 parser
pipeline, restated as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space removed from numbers and dates: space, tab, line feed,
# vertical tab, form feed, carriage return.  The no-break space is not included.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Accepted date shapes: a calendar date, optionally a time with an optional
# fraction and an optional Z or +hh:mm / -hh:mm offset.
ISO_INSTANT = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\\z"
)

SIGNED_DECIMAL = "^[+-]?[0-9]+\\z"

# English three-letter month names for months 01 to 12, in calendar order.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_fields(value) -> Column:
    """Split a raw line at every comma, dropping trailing empty fields.

    Matches Java's ``split(",")``: trailing empty strings are removed, an
    empty line gives one empty field.
    """
    return F.split(F.rtrim(_col(value), F.lit(",")), ",", -1)


def strip_ascii_whitespace(c) -> Column:
    return F.regexp_replace(_col(c), ASCII_WHITESPACE, "")


def clean_int(c, default: int = 0) -> Column:
    """White space removed, then as :func:`stripped_int`."""
    return stripped_int(strip_ascii_whitespace(c), default)


def stripped_int(c, default: int = 0) -> Column:
    """Exactly ``NA`` gives ``default``; otherwise an optionally signed
    decimal within 32 bits, else null."""
    s = _col(c)
    return (
        F.when(s == F.lit("NA"), F.lit(default).cast("int"))
        .when(s.rlike(SIGNED_DECIMAL), s.try_cast("int"))
    )


def parse_instant(c) -> Column:
    """White space removed, then as :func:`stripped_instant`."""
    return stripped_instant(strip_ascii_whitespace(c))


def stripped_instant(c) -> Column:
    """An ISO instant truncated to the millisecond.

    Date-only values are midnight and values without a zone are UTC (the jobs
    run with a UTC session time zone).  Anything else is null, including an
    impossible day, a week date or ``NA``.
    """
    s = _col(c)
    # Only a text longer than this can have more than six digits of a second.
    in_micros = F.when(F.length(s) > 26, F.regexp_replace(s, "([.][0-9]{6})[0-9]+", "$1")).otherwise(s)
    return F.when(
        s.rlike(ISO_INSTANT), F.date_trunc("millisecond", in_micros.try_cast("timestamp"))
    )


def optional_timestamp(c) -> Column:
    """As :func:`parse_instant`, with exactly ``NA`` meaning absent (null)."""
    return parse_instant(F.nullif(strip_ascii_whitespace(c), F.lit("NA")))


def optional_timestamp_ok(c) -> Column:
    """True when an optional date is ``NA`` or a valid instant; false for an
    empty or missing field and for any other text."""
    # The same expression as the date's own, so that Spark parses it once for both.
    return F.coalesce(
        optional_timestamp(c).isNotNull() | (strip_ascii_whitespace(c) == F.lit("NA")), F.lit(False)
    )


def split_tag_field(c) -> Column:
    """Split the pipe-delimited tag field into a list.

    Trailing empty items are dropped; leading and inner ones stay as empty
    strings.  A field of pipes only gives an empty list, an empty field a list
    holding one empty string.  Items are kept exactly as written.
    """
    field = _col(c)
    stripped = F.rtrim(field, F.lit("|"))
    return (
        F.when(field.isNull(), F.lit(None))
        .when(field == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\\|", -1))
    )


def tag_initial(c) -> Column:
    """First character (one code point) of a tag, case kept."""
    return F.substring(_col(c), 1, 1)


def month_key(ts) -> Column:
    """Sortable, zero-padded ``yyyyMM`` of a timestamp in the session zone."""
    return F.date_format(_col(ts), "yyyyMM")


def month_start(ts) -> Column:
    return F.date_trunc("month", _col(ts))


def year_label(key) -> Column:
    return F.substring(_col(key), 1, 4)


def month_label(key) -> Column:
    """English abbreviation of characters 5-6 of a ``yyyyMM`` key, else ``""``."""
    mm = F.substring(_col(key), 5, 2)
    expr = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        cond = mm == F.lit(f"{i:02d}")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(""))


def close_duration_ms(created, closed) -> Column:
    """Milliseconds from creation to close; 0 when open, negatives kept."""
    return F.coalesce(
        F.unix_millis(_col(closed)) - F.unix_millis(_col(created)), F.lit(0).cast("long")
    )


def whole_days(ms) -> Column:
    """Milliseconds to whole days, truncating toward zero (-1.5 days is -1).

    Uses SQL integral division (``div``), which is exact on 64-bit values and
    truncates toward zero, unlike ``floor``.
    """
    return F.call_function("div", _col(ms).cast("long"), F.lit(MILLIS_PER_DAY).cast("long"))


def decode_utf8(binary) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subsequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
