"""Readers and writers: Parquet tables, typed CSV, row ranges, exports."""
