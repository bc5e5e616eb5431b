"""Structured Streaming forms of the feed import and the daily totals."""
