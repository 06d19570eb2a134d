"""Running minutes and stint counts per player season as statistic lines arrive.

Lines stream in from a folder of Parquet files.  The query keeps only linked,
full general-source lines, drops a line id it has already seen (re-delivered
copies are identical, scrape time included), accepts lines up to 60 days
late by event time, and keeps a running aggregate per (competition, season,
player).  Each micro-batch writes the keys it changed to its own folder of
an update log (overwritten if the batch is replayed, so a restart from the
checkpoint neither loses nor double-counts lines); readers take the latest
version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tallyframe.functions.numbers import parse_integer
from tallyframe.operators.lines import ENTITY_KEY, PLAYER_LINK, cell, is_full_row, player_id

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("competition_id", IntegerType()),
        StructField("season", StringType()),
        StructField("source", StringType()),
        StructField("row_ord", IntegerType()),
        StructField("href", StringType()),
        StructField("headers", ArrayType(StringType())),
        StructField("cells", ArrayType(StringType())),
        StructField("scraped_at", TimestampType()),
    ]
)

LATENESS = "60 days"


def running_minutes(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The streaming transformation: filter, de-duplicate within the lateness bound, aggregate."""
    data = (
        lines.filter((F.col("source") == "stats") & is_full_row() & F.col("href").rlike(PLAYER_LINK))
        .withWatermark("scraped_at", lateness)
        .dropDuplicates(["line_id", "scraped_at"])
        .select(
            F.col("competition_id").cast("int").alias("competition_id"),
            "season",
            player_id().alias("player_id"),
            parse_integer(cell("Min"), default=0).alias("minutes"),
            "scraped_at",
        )
    )
    return data.groupBy(*ENTITY_KEY).agg(
        F.sum("minutes").cast("long").alias("minutes"),
        F.count(F.lit(1)).cast("long").alias("stints"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def start_minutes_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the stream over ``input_path``; returns the ``StreamingQuery``.

    With ``available_now`` it processes what is there and stops; otherwise it
    keeps polling.  Files are taken oldest first, ``files_per_batch`` at a
    time.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(input_path)
    )
    updates = running_minutes(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{output_path}/batch_id={batch_id}"
        )

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_minutes(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest running totals per player season from the update log."""
    log = spark.read.parquet(output_path)
    latest = log.groupBy(*ENTITY_KEY).agg(
        F.max_by(F.struct("minutes", "stints", "last_scraped_at"), F.col("batch_id")).alias("_v")
    )
    return latest.select(
        *ENTITY_KEY,
        F.col("_v.minutes").alias("minutes"),
        F.col("_v.stints").alias("stints"),
        F.col("_v.last_scraped_at").alias("last_scraped_at"),
    )
