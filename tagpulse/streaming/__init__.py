"""Structured Streaming jobs: closed-month totals, running totals, report
streams with quarantine, table sinks and month-change panes."""
