"""CSV sink and source: headed UTF-8 CSV with a chosen missing token and optional BOM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "﻿"


def write_csv(df: DataFrame, path: str, null_token: str = "", bom: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV without an index.

    Fields are quoted when needed and quotes doubled.  Missing values are
    written as ``null_token``.  With ``bom`` every part file starts with a
    UTF-8 byte-order mark, carried by the first header name.  Each part file
    is a complete headed CSV.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, null_tokens: Sequence[str] = ("N/A", "N/a")) -> DataFrame:
    """Read headed, quoted UTF-8 CSV; every token in ``null_tokens`` reads as missing.

    Spark's reader takes one null token, so the rest are mapped afterwards;
    a leading byte-order mark is dropped from the first header name.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    tokens = list(null_tokens)
    if tokens:
        reader = reader.option("nullValue", tokens[0])
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", False).csv(path)
    if df.columns and df.columns[0].startswith(BOM):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BOM):])
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string" and len(tokens) > 1:
            c = F.when(~c.isin(*tokens[1:]), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
