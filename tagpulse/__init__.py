"""tagpulse: per-tag monthly statistics of a tagged question feed, on Spark.

Raw question lines arrive from files or a message topic.  The library cleans and
validates them, expands every question into one row per tag and keeps a report
per (tag, creation month): questions asked and closed, time to close, score,
distinct askers and answers.  Results are available as batch totals, as months
close on a stream, or as month-change panes per tag initial and arrival hour.

Every job is a DataFrame plan built from Spark SQL functions, so Catalyst and
whole-stage code generation do the work; Python only runs in the one streaming
operator whose firing rule has no built-in equivalent.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
