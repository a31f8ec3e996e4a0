"""Readers for the feed, the topic, the archive and the report table, and
writers for the report table."""
