"""Reusable DataFrame operators: joins, statistics, encoders."""
