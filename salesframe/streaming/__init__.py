"""Structured Streaming jobs that keep keyed totals current across restarts."""
