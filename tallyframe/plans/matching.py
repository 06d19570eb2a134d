"""Jobs that link valuation rows and player seasons to market-value listings by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_money
from tallyframe.operators import matching, rollup
from tallyframe.operators.estimates import estimate_amounts, estimate_error
from tallyframe.operators.lines import ENTITY_KEY
from tallyframe.plans import sqlparts as Q
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import read_table


def _listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing records once per listing id."""
    return read_table(spark, root, "value_listings").select("listing_id", "name", "value").distinct()


def fuzzy_best_match(spark: SparkSession, root: str) -> DataFrame:
    """Each valuation row's best listing by token-sort score, if it scores at least 90."""
    left = read_table(spark, root, "player_values").select("row_no", "player")
    return matching.fuzzy_best_match(left, "row_no", "player", _listings(spark, root), "listing_id", "name", 90)


def lookup_value(spark: SparkSession, root: str) -> DataFrame:
    """Each valuation row's listed value by exactly equal normalised name."""
    left = read_table(spark, root, "player_values").select("row_no", "player")
    out = matching.lookup_value(left, "row_no", "player", _listings(spark, root), "listing_id", "name", "value")
    return out.withColumnRenamed("value", "listed_value")


def attach_values(spark: SparkSession, root: str, limit: int = 900) -> DataFrame:
    """Regular players (above ``limit`` minutes) with the value of their best-matching listing."""
    season = rollup.season_players(read_table(spark, root, "stat_lines"), limit)
    left = season.select("competition_id", "season", "player_id", "player", "minutes").withColumn(
        "_lid", F.concat_ws("\u0001", F.col("competition_id").cast("string"), "season", "player_id")
    )
    left = cut_lineage(left)  # read for the names and again for the result
    right = _listings(spark, root).filter(F.col("value").isNotNull())
    best = matching.fuzzy_best_match(left.select("_lid", "player"), "_lid", "player", right, "listing_id", "name", 90)
    out = left.join(best, "_lid", "left").join(right.select("listing_id", "value"), "listing_id", "left")
    return out.select("competition_id", "season", "player_id", "player", "minutes", "listing_id", "value", "score")


def player_value_estimates(spark: SparkSession, root: str) -> DataFrame:
    """A market value for every regular player, learned from other players' listed values.

    Statistics that add up over a season count per 90 minutes.
    """
    key = list(ENTITY_KEY)
    listed = cut_lineage(attach_values(spark, root).select(*key, "player", parse_money(F.col("value")).alias("listed_value")))
    season = cut_lineage(rollup.season_table(read_table(spark, root, "stat_lines"), 900))
    # Their number is bounded by the headers of the source tables.
    names = sorted(r[0] for r in season.select(F.explode(F.map_keys("stats"))).distinct().collect())
    header = {n: F.lit(re.sub(r"#[0-9]+$", "", n.split(":", 1)[1])) for n in names}
    per_90 = [F.when(rollup.is_averaged(header[n]), F.col("stats")[n]).otherwise(F.col("stats")[n] * 90 / F.col("minutes")) for n in names]
    features = season.select(*key, "age", "minutes", "position", "teams", *(c.alias(f"stat_{i}") for i, c in enumerate(per_90)))
    numbers = ["age", "minutes", *(f"stat_{i}" for i in range(len(names)))]
    rows = listed.select(*key, "listed_value").join(features, key, "left")
    estimates = estimate_amounts(rows, key, "player_id", "listed_value", numbers, ["position", "teams"])
    return listed.join(estimates, key).select(*key, "player", "listed_value", "estimate")


def player_value_error(spark: SparkSession, root: str) -> DataFrame:
    """How far the estimates of listed players are off, beside the error of guessing their mean."""
    return estimate_error(player_value_estimates(spark, root), "listed_value")


# --- the same result restated in DuckDB SQL, for tests ----------------------------------

LOOKUP_VALUE_SQL = f"""
WITH r AS (SELECT {Q.norm('name')} AS k, arg_min({{'id': listing_id, 'v': value}}, listing_id) AS hit
           FROM (SELECT DISTINCT ON (listing_id) * FROM value_listings) WHERE name IS NOT NULL GROUP BY 1)
SELECT p.row_no, r.hit.id AS listing_id, r.hit.v AS listed_value
FROM player_values p LEFT JOIN r ON r.k = {Q.norm('p.player')}
"""
