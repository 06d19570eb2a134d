"""Readers and writers: Parquet tables, stored HTML pages and CSV files."""
