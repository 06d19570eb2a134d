"""Token counts of texts with the tiktoken library, for jobs that need tokens but not their derivation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.bpe import SPLIT_PATTERN
from tallyframe.session import ship_package

_encodings: dict[int, tiktoken.Encoding] = {}


def share_encoding(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[], tiktoken.Encoding]:
    """Broadcast ``ranks``; the result gives a Python worker its encoding, kept between tasks."""
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))

    def encoding() -> tiktoken.Encoding:
        if key not in _encodings:
            _encodings[key] = tiktoken.Encoding(
                str(key), pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={}
            )
        return _encodings[key]

    return encoding


def count_tokens(df: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Replace ``text`` by ``into``, the token count of the whole text; null and empty texts have none."""
    encoding = share_encoding(df.sparkSession, ranks)
    kept = [c for c in df.columns if c not in (text, into)]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(into, T.LongType())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(encoding().encode_ordinary(value.as_py() or "")) for value in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64())], names=[*kept, into])

    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(text)).mapInArrow(counts, schema)
