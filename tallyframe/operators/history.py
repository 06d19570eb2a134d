"""How players and tables change over time: careers, club spells, yearly progress, corrected tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import WS, token_sort_key, trim_ws
from tallyframe.operators.lines import TABLE_KEY, cell, data_lines, numbered_headers, player_cell
from tallyframe.operators.rollup import is_averaged, number
from tallyframe.session import cut_lineage

#: A season text whose first year can be read.
SEASON_YEARS = r"^[0-9]{4}-[0-9]{4}$"


def _given(text: Column) -> Column:
    """The trimmed text, null where it is empty or 'N/a'."""
    trimmed = trim_ws(text)
    return F.when(~trimmed.isin("", "N/a"), trimmed)


def _by_first_use(lines: DataFrame, value: str, into: str) -> DataFrame:
    """Per player the distinct values in order of first appearance; gathers one entry per distinct value."""
    firsts = lines.groupBy("player_id", value).agg(F.min("at").alias("first"))
    entries = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), F.struct("first", value))))
    return firsts.groupBy("player_id").agg(F.transform(entries, lambda e: e[value]).alias(into))


def player_careers(stat_lines: DataFrame) -> DataFrame:
    """One row per linked player over all competitions and seasons.

    Reads the general source once per ``line_id``.  Lines follow season text,
    competition, position and line id.  Unreadable minutes and goals count 0.
    Players without any name or team have empty lists and a null name.
    ``namesakes`` are other ids that share a name, ignoring case.
    """
    lines = data_lines(stat_lines, source="stats").where(F.array_contains("headers", "Player"))
    lines = lines.select(
        "player_id",
        "season",
        F.struct("season", "competition_id", "row_ord", "line_id").alias("at"),
        F.regexp_replace(_given(player_cell()), rf"(?U){WS}+", " ").alias("name"),
        _given(cell("Squad")).alias("team"),
        F.coalesce(number(cell("Min")), F.lit(0.0)).alias("minutes"),
        F.coalesce(number(cell("Gls")), F.lit(0.0)).alias("goals"),
    )
    by_season = lines.groupBy("player_id", "season").agg(
        F.sum("minutes").alias("minutes"),
        F.sum("goals").alias("goals"),
        F.max_by(F.struct("at", "name"), F.when(F.col("name").isNotNull(), F.col("at"))).alias("named"),
    )
    totals = by_season.groupBy("player_id").agg(
        F.max_by("named.name", "named.at").alias("player"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("*").alias("seasons"),
        F.sum("minutes").alias("minutes"),
        F.sum("goals").alias("goals"),
        F.min_by("season", F.struct(-F.col("minutes"), F.col("season"))).alias("peak_season"),
    )
    names = cut_lineage(_by_first_use(lines, "name", "names"))
    bearers = names.select("player_id", F.explode(F.array_distinct(F.transform("names", F.lower))).alias("name"))
    shared = bearers.groupBy("name").agg(F.collect_list("player_id").alias("ids")).where(F.size("ids") > 1)
    others = F.array_remove(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), F.col("player_id"))
    namesakes = bearers.join(shared, "name").groupBy("player_id").agg(others.alias("namesakes"))
    careers = totals.join(names, "player_id").join(_by_first_use(lines, "team", "teams"), "player_id")
    return careers.join(namesakes, "player_id", "left").select(
        *("player_id", "player", "names", "teams", "first_season", "last_season", "seasons", "minutes", "goals", "peak_season"),
        F.coalesce("namesakes", F.array().cast("array<string>")).alias("namesakes"),
    )


def club_spells(listings: DataFrame, value: Column) -> DataFrame:
    """One row per unbroken spell of a player at a club, from dated listings.

    ``value`` is the number a listing gives for the player, or null.  Listings
    count once per ``listing_id``; those without a name or club are left out.
    Names are compared without case, spacing and word order.

    Listings are sorted over the whole cluster and first joined into runs
    within each sorted partition, so a player with very many listings is
    spread over tasks; only runs are brought together per player.
    """
    dated = listings.select(
        token_sort_key("name").alias("name"), trim_ws(F.col("club")).alias("club"), "listed_at", "listing_id", value.alias("value")
    ).distinct()
    dated = dated.where("name <> '' AND club <> ''").repartitionByRange("name", "listed_at", "listing_id")
    dated = cut_lineage(dated.withColumn("part", F.spark_partition_id()))
    at = F.struct("listed_at", "listing_id")
    in_part = Window.partitionBy("name", "part").orderBy("listed_at", "listing_id")
    runs = _numbered_runs(dated, in_part, "run").groupBy("name", "part", "run").agg(
        F.first("club").alias("club"),
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.count("*").alias("listings"),
        F.min_by("value", F.when(F.col("value").isNotNull(), at)).alias("first_value"),
        F.max_by("value", F.when(F.col("value").isNotNull(), at)).alias("last_value"),
    )
    spells = _numbered_runs(runs, Window.partitionBy("name").orderBy("first"), "spell").groupBy("name", "spell").agg(
        F.first("club").alias("club"),
        F.min("first.listed_at").alias("started_at"),
        F.max("last.listed_at").alias("last_seen_at"),
        F.sum("listings").alias("listings"),
        F.min_by("first_value", F.when(F.col("first_value").isNotNull(), F.col("first"))).alias("first_value"),
        F.max_by("last_value", F.when(F.col("last_value").isNotNull(), F.col("first"))).alias("last_value"),
    )
    before = F.lag("club").over(Window.partitionBy("name").orderBy("spell"))
    return spells.select(
        "name", "spell", "club", before.alias("from_club"), "started_at", "last_seen_at", "listings", "first_value", "last_value"
    )


def _numbered_runs(rows: DataFrame, window: Window, into: str) -> DataFrame:
    """Add the number, from 1, of the run of equal clubs that each row belongs to."""
    begins = (~F.col("club").eqNullSafe(F.lag("club").over(window))).cast("int")
    return rows.withColumn("begins", begins).withColumn(into, F.sum("begins").over(window).cast("int")).drop("begins")


def season_progress(season: DataFrame) -> DataFrame:
    """Change of each player's statistics since the season directly before, in the same competition.

    ``season`` is the season table.  Sums count per 90 minutes, averages as
    they are.  Only statistics with a value in both seasons appear; players
    without a row in the season before, and seasons that are not written as
    two years, give no row.
    """
    header = lambda name: F.regexp_replace(F.regexp_replace(name, "^[^:]*:", ""), "#[0-9]+$", "")
    rate = lambda name, value: F.when(is_averaged(header(name)), value).otherwise(value * 90 / F.col("minutes"))
    rows = season.where(F.col("season").rlike(SEASON_YEARS)).select(
        *("competition_id", "season", "player_id", "player", "minutes"),
        F.transform_values("stats", rate).alias("rates"),
        F.substring("season", 1, 4).cast("int").alias("year"),
    )
    rows = cut_lineage(rows)
    earlier = rows.select(
        *("competition_id", "player_id"),
        (F.col("year") + 1).alias("year"),
        F.col("season").alias("previous_season"),
        F.col("minutes").alias("previous_minutes"),
        F.col("rates").alias("previous_rates"),
    )
    change = F.map_zip_with("rates", "previous_rates", lambda _, now, then: F.round(now - then, 6))
    return rows.join(earlier, ["competition_id", "player_id", "year"]).select(
        *("competition_id", "season", "player_id", "player", "previous_season", "minutes", "previous_minutes"),
        F.map_filter(change, lambda _, value: value.isNotNull()).alias("changes"),
    )


def table_changes(parsed: DataFrame) -> DataFrame:
    """Player rows that differ between successive fetches of the same statistic table.

    ``parsed`` comes from ``parse_stat_pages``.  A player's rows on a page are
    matched in document order.  ``before`` and ``after`` hold all fields of a
    removed or added row, and only the differing ones of a changed row.
    """
    fetches = Window.partitionBy(*TABLE_KEY).orderBy("fetched_at", "page_id")
    tables = parsed.where("has_table = 'yes'").select(*TABLE_KEY, "page_id", F.lag("page_id").over(fetches).alias("previous_page_id"))
    tables = tables.where("previous_page_id IS NOT NULL")

    width = F.least(F.size("headers"), F.size("cells"))
    fields = F.arrays_zip(
        F.slice("headers", 1, width).alias("header"), F.slice(numbered_headers("headers", "#"), 1, width).alias("field"), F.slice("cells", 1, width).alias("text")
    )
    fields = F.filter(fields, lambda f: (f["header"] != "Rk") & (trim_ws(f["header"]) != ""))
    nth = F.row_number().over(Window.partitionBy("page_id", "player_id").orderBy("row_ord"))
    rows = parsed.where("has_table = 'row' AND player_id IS NOT NULL").select(
        "page_id", "player_id", nth.alias("nth"), F.map_from_entries(F.transform(fields, lambda f: F.struct(f["field"], f["text"]))).alias("fields")
    )
    later = rows.join(tables.select("page_id"), "page_id").withColumnRenamed("fields", "now")
    earlier = rows.withColumnRenamed("page_id", "previous_page_id").join(tables.select("page_id", "previous_page_id"), "previous_page_id")
    earlier = earlier.select("page_id", "player_id", "nth", F.col("fields").alias("then"))
    both = later.join(earlier, ["page_id", "player_id", "nth"], "full")

    def differing(one: str, other: str) -> Column:
        changed = F.map_filter(one, lambda field, text: ~text.eqNullSafe(F.try_element_at(F.col(other), field)))
        return F.when(F.col(other).isNull(), F.col(one)).otherwise(changed)

    kind = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    both = both.select("page_id", "player_id", "nth", kind.alias("change"), differing("then", "now").alias("before"), differing("now", "then").alias("after"))
    both = both.where((F.col("change") != "changed") | (F.size("before") + F.size("after") > 0))
    return both.join(tables, "page_id").select(
        "page_id", "previous_page_id", F.col("competition_id").cast("int"), "season", "source", "player_id", "nth", "change", "before", "after"
    )
