"""Merges all statistic sources of a competition season into one row per player name.

Every column comes whole from one source: the first, in a stated order, that
has a value for any player of the base table.  Names link the sources, so
each source counts with its first line per name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_name, trim_ws
from tallyframe.operators.lines import cell, is_full_row, is_named_row, numbered_headers
from tallyframe.operators.rollup import line_order, number

GROUP = ("competition_id", "season")
#: Headers that number, name or link a row and hold nothing to merge.
ROW_HEADERS = ("Rk", "Player", "Matches")
MISSING = ("", "N/a")


class MergedSources(NamedTuple):
    """The merged rows, and the columns that no source could supply."""

    players: DataFrame  # competition_id, season, name, values, sources
    unsupplied: DataFrame  # competition_id, season, column


def cell_map() -> Column:
    """Cells by numbered header (``H``, ``H_2``); missing ones are null, and of equal names the first counts."""
    names = numbered_headers("headers", "_")
    cells = F.transform("cells", lambda c: F.when(~trim_ws(c).isin(*MISSING), trim_ws(c)))
    pairs = F.arrays_zip(F.col("headers").alias("h"), names.alias("name"), cells.alias("value"))
    wanted = F.filter(pairs, lambda p: ~p["h"].isin(*ROW_HEADERS) & (trim_ws(p["h"]) != ""))
    once = F.filter(wanted, lambda p, i: F.array_position(F.transform(wanted, lambda q: q["name"]), p["name"]) == i + 1)
    # Only a table whose own headers look numbered has equal names; the others are spared the search.
    unique = F.size(F.array_distinct(names)) == F.size(names)
    return F.map_from_entries(F.transform(F.when(unique, wanted).otherwise(once), lambda p: F.struct(p["name"], p["value"])))


def merge_sources(lines: DataFrame, order: Sequence[str], base: str = "stats", min_minutes: float = 90) -> MergedSources:
    """One row per name of the base source with more than ``min_minutes``, with the columns of all sources.

    Each source counts with its first line per name, so copies of a line change
    nothing; lines without a name or with too few cells do not count.  ``values`` maps each column to its text, null where
    the chosen source has none for this player; ``sources`` maps it to the
    source chosen for the competition season.

    The raw lines are moved once.  Sources are chosen by an aggregate
    per competition season and column, so only as many rows as there are
    headers are gathered for each season.
    """
    df = lines.select("line_id", *GROUP, "source", "row_ord", "headers", "cells")
    df = df.where(F.col("source").isin(*order) & is_full_row() & is_named_row())
    df = df.select(*GROUP, "source", clean_name(cell("Player")).alias("name"), "headers", "cells", line_order().alias("place"))
    firsts = df.groupBy(*GROUP, "source", "name").agg(F.min_by(F.struct("headers", "cells"), "place").alias("line"))
    firsts = firsts.select(*GROUP, "source", "name", "line.*")
    regular = (F.col("source") == base) & (number(cell("Min")) > min_minutes)
    firsts = firsts.select(*GROUP, "name", "source", cell_map().alias("cells"), F.coalesce(regular, F.lit(False)).alias("regular"))
    # One row per name, so its sources (eight at most) lie together.
    named = firsts.groupBy(*GROUP, "name").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "cells"))).alias("by_source"), F.max("regular").alias("regular")
    )

    place = F.array_position(F.array(*(F.lit(s) for s in order)), F.col("source"))
    found = named.select(*GROUP, "regular", F.explode("by_source").alias("source", "cells"))
    found = found.select(*GROUP, "regular", "source", F.explode("cells").alias("column", "value"))
    usable = F.col("regular") & F.col("value").isNotNull()
    chosen = found.groupBy(*GROUP, "column").agg(F.min_by("source", F.when(usable, place)).alias("source"))
    supplied = chosen.where("source IS NOT NULL").groupBy(*GROUP).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column", "source")))).alias("sources")
    )
    values = F.transform_values("sources", lambda column, source: F.col("by_source")[source][column])
    players = named.where("regular").join(supplied, list(GROUP)).select(*GROUP, "name", values.alias("values"), "sources")
    return MergedSources(players, chosen.where("source IS NULL").select(*GROUP, "column"))
