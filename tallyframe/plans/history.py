"""Jobs that follow players, teams and stored tables over time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_grouped_number, parse_money
from tallyframe.operators import history, rollup
from tallyframe.operators import team_statistics as teams
from tallyframe.operators.lines import cell
from tallyframe.operators.matching import fuzzy_best_match
from tallyframe.session import checkpoint_dir, cut_lineage
from tallyframe.sources import csv, pages
from tallyframe.sources.tables import read_table

PLAYER_SEASON = ["competition_id", "season", "player"]


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    """One career row per player: names, teams, totals, peak season and namesakes."""
    return history.player_careers(read_table(spark, root, "stat_lines"))


def club_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each listed player's unbroken spells at clubs, with first and last market value."""
    return history.club_spells(read_table(spark, root, "value_listings"), parse_money(F.col("value")))


def season_progress(spark: SparkSession, root: str) -> DataFrame:
    """Change of each player's rates since the season before."""
    return history.season_progress(rollup.season_table(read_table(spark, root, "stat_lines"), 90))


def team_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and spread of every statistic per competition season and team."""
    return teams.team_statistics(read_table(spark, root, "stat_lines"))


def table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players added, removed or corrected between successive fetches of a table."""
    return history.table_changes(cut_lineage(pages.parse_stat_pages(read_table(spark, root, "stat_pages"))))


def valued_players(stat_pages: DataFrame, listing_pages: DataFrame, limit: int = 900, threshold: int = 90) -> DataFrame:
    """Regular players of stored statistic pages with the market value that stored listing pages give.

    A player counts once per competition season, at the first row, and needs
    more than ``limit`` minutes.  Of each listing URL only the latest fetch
    with any usable record counts.  The value is that of the most similar
    name scoring at least ``threshold``; players without one stay, with null.
    """
    rows = pages.extract_stat_pages(stat_pages.where("source = 'stats'"))
    field = lambda name: F.nullif(cell(name), F.lit(""))
    first = F.min_by(
        F.struct(field("Nation").alias("nation"), field("Squad").alias("team"), field("Pos").alias("position"), field("Age").alias("age"), cell("Min").alias("minutes")),
        "row_ord",
    )
    players = rows.withColumn("player", field("Player")).where("player IS NOT NULL").groupBy(*PLAYER_SEASON).agg(first.alias("first"))
    players = cut_lineage(players.where(parse_grouped_number(F.col("first.minutes")) > limit))

    records = pages.extract_listing_pages(listing_pages).where(r"name RLIKE '(?U)[^\\s]' AND value RLIKE '(?U)[^\\s]'")
    records = cut_lineage(records.join(listing_pages.select("page_id", "url", "fetched_at"), "page_id"))
    latest = records.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")).select("page_id")
    # In order: where a record stands decides between equal scores.
    listed = records.join(latest, "page_id", "left_semi").select("name", F.struct("page_no", "page_id", "rec_ord", "value").alias("listing"))
    names = players.select("player").distinct()
    values = fuzzy_best_match(names.withColumn("name", F.col("player")), "player", "name", listed, "listing", "name", threshold)
    return players.join(values, "player", "left").select(
        *PLAYER_SEASON, "first.nation", "first.team", "first.position", "first.age", F.col("listing.value").alias("value")
    )


def valued_players_from_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the valuation input made from stored pages as CSV with a byte-order mark, and return it.

    Missing values are written as ``N/A``.  Without ``path`` the file goes to
    a new folder under the session's checkpoint folder.
    """
    target = path or f"{checkpoint_dir(spark)}/valued-players-{uuid.uuid4().hex}"
    valued = cut_lineage(valued_players(read_table(spark, root, "stat_pages"), read_table(spark, root, "listing_pages")))
    csv.write_csv(valued, target, null_token="N/A", bom=True)
    return valued
