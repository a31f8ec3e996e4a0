"""Column expressions used by the jobs: cleaning, parsing and derivations.

Each function takes and returns ``pyspark.sql.Column`` objects built from
``pyspark.sql.functions``, so they run inside whole-stage code generation and
work the same on batch and streaming DataFrames.
"""

from tagpulse.functions.columns import (
    ASCII_WHITESPACE,
    ISO_INSTANT,
    MONTH_ABBREVIATIONS,
    clean_int,
    close_duration_ms,
    decode_utf8,
    feed_fields,
    month_key,
    month_label,
    month_start,
    optional_timestamp,
    optional_timestamp_ok,
    parse_instant,
    split_tag_field,
    strip_ascii_whitespace,
    stripped_instant,
    stripped_int,
    tag_initial,
    whole_days,
    year_label,
)

__all__ = [
    "ASCII_WHITESPACE",
    "ISO_INSTANT",
    "MONTH_ABBREVIATIONS",
    "clean_int",
    "close_duration_ms",
    "decode_utf8",
    "feed_fields",
    "month_key",
    "month_label",
    "month_start",
    "optional_timestamp",
    "optional_timestamp_ok",
    "parse_instant",
    "split_tag_field",
    "strip_ascii_whitespace",
    "stripped_instant",
    "stripped_int",
    "tag_initial",
    "whole_days",
    "year_label",
]
