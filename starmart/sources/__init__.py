"""Readers: staged Parquet tables, raw JSON log files and song files."""
