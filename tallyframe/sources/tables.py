"""Access to a folder of stored Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Callers select the columns they need right after reading, so Catalyst
    prunes the scan to those columns and pushes filters into the reader.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
