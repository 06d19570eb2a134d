"""Jobs over extracted market-value listing records (``value_listings``).

Listing records come from paged market-value lists: a name, a money text and
some context, with the page number and the row position on the page.  Names
differ from statistic names by case, token order, accents and padding, so the
jobs here clean and normalise them for matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyframe.functions import similarity
from tallyframe.functions.numbers import parse_money as parse_money_col
from tallyframe.functions.text import clean_name as clean_name_col
from tallyframe.functions.text import first_token as first_token_col
from tallyframe.functions.text import normalize_name as normalize_name_col
from tallyframe.operators import features
from tallyframe.operators.ordering import first_row, ordinal_within
from tallyframe.plans import sqlparts as Q
from tallyframe.session import ship_package
from tallyframe.sources.tables import read_table

# The fixed record layout listing records are forced into.
RECORD_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("name", StringType()),
        StructField("value", StringType()),
        StructField("nation", StringType()),
        StructField("age", IntegerType()),
    ]
)


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "value_listings")


def _distinct(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Listing records once per listing id.

    Re-delivered copies are identical in every column, so a distinct over
    the selected columns is a hash aggregate equal to de-duplication by id.
    """
    return _listings(spark, root).select("listing_id", *cols).distinct()


def append_batches(spark: SparkSession, root: str) -> DataFrame:
    """All records as one ordered list: page, then row position, then id; copies kept."""
    df = _listings(spark, root).select("page_no", "row_ord", "listing_id", "name", "value")
    ordered = ordinal_within(df, [], ["page_no", "row_ord", "listing_id"], name="ord")
    return ordered.select(F.col("ord").cast("long"), "listing_id", "name", "value")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Records forced into the fixed record layout; absent columns are null."""
    return features.conform_schema(_listings(spark, root), RECORD_SCHEMA)


def keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The whole first record (page, row, id order) of each normalised name."""
    df = _listings(spark, root).filter(F.col("name").isNotNull()).select(
        normalize_name_col(F.col("name")).alias("name_key"), "page_no", "row_ord", "listing_id", "value"
    )
    return first_row(df, ["name_key"], ["page_no", "row_ord", "listing_id"], ["listing_id", "value"])


def clean_name(spark: SparkSession, root: str) -> DataFrame:
    """Names reduced to letters, digits, underscores and white space."""
    return _distinct(spark, root, "name").select("listing_id", clean_name_col(F.col("name")).alias("clean"))


def first_token(spark: SparkSession, root: str) -> DataFrame:
    """The first white-space separated token of each name."""
    return _distinct(spark, root, "name").select("listing_id", first_token_col(F.col("name")).alias("token"))


def normalize_name(spark: SparkSession, root: str) -> DataFrame:
    """Names lower-cased with single spaces and trimmed, for matching."""
    return _distinct(spark, root, "name").select("listing_id", normalize_name_col(F.col("name")).alias("norm"))


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Money texts ('€12.5M', '£800K') as numbers; junk is null."""
    return _distinct(spark, root, "value").select("listing_id", parse_money_col(F.col("value")).alias("value_num"))


def token_sort_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of each name with a variant of itself: tokens reversed and the last character dropped.

    The variant exercises the score on realistic near-duplicates: token
    order never matters and one dropped character costs a little.
    """
    ship_package(spark)
    df = _distinct(spark, root, "name").filter(F.col("name").isNotNull())
    df = df.withColumn("_v", F.array_join(F.reverse(F.split(normalize_name_col(F.col("name")), " ")), " "))
    df = df.withColumn("_b", F.expr("substring(_v, 1, greatest(length(_v) - 1, 0))"))
    return df.select("listing_id", similarity.token_sort_ratio(F.col("name"), F.col("_b")).alias("score"))


# --- the same results restated in DuckDB SQL, for tests ---------------------------------

_DISTINCT = "(SELECT DISTINCT ON (listing_id) * FROM value_listings)"

APPEND_BATCHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY page_no, row_ord, listing_id) AS BIGINT) AS ord, listing_id, name, value
FROM value_listings
"""

CONFORM_SCHEMA_SQL = (
    "SELECT listing_id, name, value, CAST(NULL AS VARCHAR) AS nation, CAST(age AS INTEGER) AS age FROM value_listings"
)

KEEP_FIRST_SQL = f"""
SELECT name_key, r.listing_id AS listing_id, r.value AS value FROM (
  SELECT {Q.norm('name')} AS name_key,
         arg_min({{'listing_id': listing_id, 'value': value}}, (page_no, row_ord, listing_id)) AS r
  FROM value_listings WHERE name IS NOT NULL GROUP BY 1)
"""

CLEAN_NAME_SQL = f"""
SELECT listing_id, coalesce(regexp_replace({Q.trim('name')}, '[^\\p{{L}}\\p{{Nd}}_{Q.WS[1:-1]}]', '', 'g'), '') AS clean
FROM {_DISTINCT}
"""

FIRST_TOKEN_SQL = f"""
SELECT listing_id, CASE WHEN regexp_extract(name, '{Q.NON_WS}+', 0) = '' THEN name
                        ELSE regexp_extract(name, '{Q.NON_WS}+', 0) END AS token
FROM {_DISTINCT}
"""

NORMALIZE_NAME_SQL = f"SELECT listing_id, {Q.norm('name')} AS norm FROM {_DISTINCT}"

PARSE_MONEY_SQL = f"SELECT listing_id, {Q.money('value')} AS value_num FROM {_DISTINCT}"
