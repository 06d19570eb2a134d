"""Runs a keyed streaming aggregate over arriving Parquet files and keeps a log of its updates.

Each micro-batch writes the keys it changed to a folder of its own, which a
repeated batch overwrites.  So a restart from the checkpoint neither loses nor
repeats an update, and the latest entry of each key is its current state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_updates(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    aggregate: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``aggregate`` over the files in ``input_path``, oldest first.

    With ``available_now`` the query handles what is there and stops; otherwise
    it keeps polling.
    """
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(input_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = aggregate(arriving).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(write_batch).start()


def current_state(spark: SparkSession, output_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest logged row of each key."""
    log = spark.read.parquet(output_path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, "_row.*")
