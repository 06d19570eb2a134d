"""Current and highest market value of every player while listings arrive.

The state holds one row per name: the listing with the latest time, the
highest value and the number of listings.  An old listing that arrives late
can raise the highest value and the count, but never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tallyframe.functions.numbers import parse_money
from tallyframe.functions.text import normalize_name

LISTING_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("name", StringType()),
        StructField("value", StringType()),
        StructField("club", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

LATENESS = "60 days"


def current_values(listings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """One row per normalised name; works on a stream and on a stored table.

    Listings without a name or a readable value do not count, and a listing
    id counts once, as long as its copy is no later than ``lateness``.  Of
    equally late listings the one with the highest id is current.
    """
    usable = listings.withWatermark("listed_at", lateness).dropDuplicates(["listing_id", "listed_at"])
    usable = usable.select(normalize_name(F.col("name")).alias("name"), "listing_id", "listed_at", "club", parse_money(F.col("value")).alias("value"))
    latest = F.max(F.struct("listed_at", "listing_id", "club", "value")).alias("latest")
    grouped = usable.where("name <> '' AND value IS NOT NULL").groupBy("name")
    found = grouped.agg(latest, F.max("value").alias("highest"), F.count("*").alias("listings"))
    return found.select("name", "latest.listing_id", "latest.listed_at", "latest.club", "latest.value", "highest", "listings")
