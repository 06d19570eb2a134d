"""End-to-end jobs over a folder of stored tables.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table per
name (``<root>/stat_lines.parquet`` and so on), and returns a DataFrame.
"""
