"""Roll-ups of raw statistic rows to one row per entity season.

Every roll-up aggregates each source per key *before* anything is combined, so
a player with several stints in several tables is never multiplied by a join.
Aggregates are partial (map-side) wherever Spark allows, which keeps a hot
key from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import age_years, parse_grouped_number, parse_integer
from tallyframe.functions.text import clean_name, country_code, trim_ws
from tallyframe.operators.lines import (
    ENTITY_KEY,
    IDENTITY_HEADERS,
    cell,
    data_lines,
    is_full_row,
    numbered_headers,
    player_cell,
    player_id,
)
from tallyframe.operators.ordering import first_non_null
from tallyframe.operators.season_sums import season_sums

KEY = list(ENTITY_KEY)


def line_order() -> Column:
    """Order of lines within a table: position, then line id."""
    return F.struct(F.col("row_ord"), F.col("line_id"))


def number(c: Column) -> Column:
    """A cell as a number: trimmed, thousands commas removed, plain decimal, else null."""
    return parse_grouped_number(c)


def is_averaged(header: Column) -> Column:
    """Rates are averaged over stints: '%' or '/' in the name, a '90' suffix, or Dist."""
    return header.contains("%") | header.contains("/") | header.endswith("90") | (header == "Dist")


def stat_entries(lines: DataFrame, sep: str = "#", carried: Sequence[str] = ()) -> DataFrame:
    """One row per (line, statistic): the statistic is 'source:H' or 'source:H#k'.

    Identity headers and blank headers are left out.  ``carried`` columns of
    the line are kept.
    """
    zipped = F.arrays_zip(
        F.col("headers").alias("h"), numbered_headers("headers", sep).alias("n"), F.col("cells").alias("c")
    )
    exploded = lines.select(*KEY, *carried, "source", F.explode(zipped).alias("e"))
    header = F.col("e.h")
    return exploded.filter(~header.isin(*IDENTITY_HEADERS) & (trim_ws(header) != "")).select(
        *KEY,
        *carried,
        F.concat(F.col("source"), F.lit(":"), F.col("e.n")).alias("stat"),
        number(F.col("e.c")).alias("value"),
        is_averaged(header).alias("averaged"),
    )


def ordered_distinct_join(df: DataFrame, key: Sequence[str], value: str, order: Column, out: str, sep: str = ", ") -> DataFrame:
    """Distinct non-empty values of ``value`` joined by ``sep`` in order of first appearance.

    Reduced to one row per (key, value) first, so the list gathered per key
    is bounded by its number of distinct values.  Null and empty values are
    dropped inside the aggregate, not by a row filter, so the input plan
    stays identical to other branches that read the same lines and Spark
    can share their exchange; a key with no usable value gets ''.
    """
    firsts = df.groupBy(*key, value).agg(F.min(order).alias("_first"))
    usable = F.col(value).isNotNull() & (F.col(value) != "")
    kept = F.collect_list(F.when(usable, F.struct(F.col("_first"), F.col(value))))
    return firsts.groupBy(*key).agg(F.array_join(F.transform(F.array_sort(kept), lambda s: s[value]), sep).alias(out))


def concat_distinct(lines: DataFrame) -> DataFrame:
    """Each player's distinct teams in a competition season, in order of first appearance.

    Every player season gets a row, with '' when no line names a squad; the
    lines are read once.
    """
    stats = data_lines(lines, source="stats").withColumn("squad", cell("Squad")).withColumn("_ord", line_order())
    return ordered_distinct_join(stats, KEY, "squad", F.col("_ord"), "teams")


def season_identity(lines: DataFrame, counted: Column | None = None) -> DataFrame:
    """Identity fields and minutes per entity season.

    Only lines where ``counted`` holds (all lines when it is None) give
    values; the others still form groups, with null fields and null minutes.
    """

    def only(c: Column) -> Column:
        return c if counted is None else F.when(counted, c)

    ordv = line_order()
    df = lines.select(
        *KEY,
        ordv.alias("_ord"),
        *(only(c).alias(name) for name, c in identity_fields().items()),
    )
    o = F.col("_ord")
    return df.groupBy(*KEY).agg(
        first_non_null(F.col("player"), o).alias("player"),
        first_non_null(F.col("nation"), o).alias("nation"),
        first_non_null(F.col("position"), o).alias("position"),
        first_non_null(F.col("age"), o).alias("age"),
        F.sum("minutes").cast("long").alias("minutes"),
    )


def season_lines(stat_lines: DataFrame) -> DataFrame:
    """Data lines that the season table is made of: with a complete key, from tables that have a Player header."""
    lines = data_lines(stat_lines, by_entity=True).filter(F.array_contains("headers", "Player"))
    return lines.filter(F.col("competition_id").isNotNull() & F.col("season").isNotNull() & F.col("player_id").isNotNull())


def identity_fields() -> dict[str, Column]:
    """Identity fields and minutes of a line."""
    return {
        "player": player_cell(),
        "position": cell("Pos"),
        "age": age_years(cell("Age")),
        "nation": country_code(cell("Nation")),
        "minutes": parse_integer(cell("Min"), default=0),
    }


def season_table(stat_lines: DataFrame, min_minutes: int = 90) -> DataFrame:
    """One audited row per (competition, season, player) above ``min_minutes``.

    Data lines count once per line id, need a player link and one cell per
    header, and come from tables that have a Player header.  Identity fields
    are the first non-null values of general-source lines in table order;
    teams are their distinct squads in order of first appearance; ``stats``
    maps every statistic of every source to its roll-up.

    Lines are reduced to their numbers where they are read, moved once to
    their entity season and added up there in one pass.
    """
    lines = stat_lines.where(is_full_row() & F.array_contains("headers", "Player")).withColumn("player_id", player_id())
    lines = lines.where(F.col("competition_id").isNotNull() & F.col("season").isNotNull() & F.col("player_id").isNotNull())
    general = F.col("source") == "stats"
    fields = {**identity_fields(), "squad": cell("Squad")}
    lines = lines.select("line_id", *KEY, "row_ord", "source", "headers", "cells", *(F.when(general, c).alias(n) for n, c in fields.items()))
    table = season_sums(lines, KEY, ["row_ord", "line_id"], ["player", "nation", "position", "age"], "minutes", "squad")
    return table.where(F.col("minutes") > min_minutes).select(
        F.col("competition_id").cast("int"),
        "season",
        "player_id",
        "player",
        "nation",
        "position",
        F.col("age").cast("int"),
        "teams",
        "minutes",
        "stats",
    )


def season_players(stat_lines: DataFrame, min_minutes: int = 90) -> DataFrame:
    """The season table's rows with identity fields and minutes only.

    Rows and fields equal those of :func:`season_table`.  Only general-source
    lines are read, and that filter reaches the scan, so jobs that need no
    teams or statistics neither read nor shuffle the other sources.
    """
    lines = data_lines(stat_lines, source="stats").filter(F.array_contains("headers", "Player"))
    ident = season_identity(lines).filter(F.col("minutes") > min_minutes)
    return ident.select(
        F.col("competition_id").cast("int"),
        "season",
        "player_id",
        "player",
        "nation",
        "position",
        F.col("age").cast("int"),
        F.col("minutes").cast("long"),
    )


def write_season_table(season: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the season table as Parquet partitioned by competition and season.

    A range sort on the partition columns keeps files few per folder without
    sending a large competition to a single task.
    """
    (
        season.repartitionByRange("competition_id", "season", "player_id")
        .write.mode(mode)
        .partitionBy("competition_id", "season")
        .parquet(path)
    )


def consolidate(lines: DataFrame, sums: Sequence[tuple[str, str, int]], means: Sequence[tuple[str, str, int]], source: str = "stats") -> DataFrame:
    """Roll one source's stints up per entity season by a sum or mean rule per column.

    ``sums`` and ``means`` hold ``(output, header, occurrence)``.  A sum of
    only missing values is 0; a mean ignores missing values and is null when
    all are missing.
    """
    df = data_lines(lines, source=source)
    aggs = [F.coalesce(F.sum(number(cell(h, k))), F.lit(0.0)).alias(name) for name, h, k in sums]
    aggs += [F.avg(number(cell(h, k))).alias(name) for name, h, k in means]
    return df.groupBy(*KEY).agg(*aggs)


def first_identity(lines: DataFrame, fields: Sequence[tuple[str, str]], source: str = "stats", missing: Sequence[str] = ("", "N/a")) -> DataFrame:
    """Per entity season, the first non-missing trimmed cell of each identity field.

    Fields are taken independently, so they may come from different lines.
    ``fields`` holds ``(output, header)``.
    """
    df = data_lines(lines, source=source)
    o = line_order()
    aggs = []
    for name, header in fields:
        v = trim_ws(cell(header))
        v = F.when(~v.isin(*missing), v)
        aggs.append(first_non_null(v, o).alias(name))
    return df.groupBy(*KEY).agg(*aggs)


def above_threshold(lines: DataFrame, limit: int = 900) -> DataFrame:
    """Entity seasons whose summed general-source minutes are strictly above ``limit``."""
    df = data_lines(lines, source="stats")
    minutes = df.groupBy(*KEY).agg(F.sum(parse_integer(cell("Min"), default=0)).cast("long").alias("minutes"))
    return minutes.filter(F.col("minutes") > limit)


def join_sources(lines: DataFrame, rules: Sequence[tuple[str, str, str, int, str]], base: str = "stats") -> DataFrame:
    """Per-source roll-ups attached to the base source's entity seasons.

    ``rules`` holds ``(output, source, header, occurrence, 'sum'|'mean')``.
    Equivalent to rolling each source up and left-joining it to the base on
    the entity key, but done as one conditional aggregate: one shuffle, no
    join.  A key a source lacks gives null; a sum over only missing values 0.
    """
    sources = sorted({base, *[r[1] for r in rules]})
    df = data_lines(lines).filter(F.col("source").isin(*sources))
    aggs = [F.max(F.col("source") == base).alias("_in_base")]
    for name, source, header, k, how in rules:
        in_source = F.col("source") == source
        v = F.when(in_source, number(cell(header, k)))
        present = F.max(in_source)
        if how == "sum":
            agg = F.when(present, F.coalesce(F.sum(v), F.lit(0.0)))
        else:
            agg = F.avg(v)
        aggs.append(agg.alias(name))
    out = df.groupBy(*KEY).agg(*aggs).filter(F.col("_in_base")).drop("_in_base")
    return out.select(*KEY, *[r[0] for r in rules])


def merge_first_source(lines: DataFrame, column: tuple[str, int], sources: Sequence[str], base: str = "stats") -> DataFrame:
    """A name-keyed column taken whole from the first source that fills it.

    Rows are keyed by (competition, season, cleaned name); each source keeps
    its first line per key.  For every competition season the first source in
    ``sources`` that gives a readable number to at least one base row supplies
    the whole column, with nulls where it lacks a name.  It is never a per-row
    coalesce of sources.
    """
    header, k = column
    group = ["competition_id", "season"]
    wanted = [base, *sources]
    df = lines.select("line_id", *group, "source", "row_ord", "headers", "cells").filter(
        F.col("source").isin(*wanted) & is_full_row()
    )
    df = df.distinct().filter(cell("Player").isNotNull())
    df = df.select(*group, "source", clean_name(cell("Player")).alias("name"), line_order().alias("_ord"), number(cell(header, k)).alias("v"))
    firsts = df.groupBy(*group, "source", "name").agg(F.min_by("v", "_ord").alias("v"))
    wide = firsts.groupBy(*group, "name").agg(
        F.max(F.col("source") == base).alias("_base"),
        *[F.max(F.when(F.col("source") == s, F.col("v"))).alias(f"_v{i}") for i, s in enumerate(sources)],
    ).filter(F.col("_base"))
    chosen = wide.groupBy(*group).agg(*[F.max(F.col(f"_v{i}").isNotNull()).alias(f"_ok{i}") for i in range(len(sources))])
    pick_src = F.lit(None).cast("string")
    pick_val = F.lit(None).cast("double")
    for i in reversed(range(len(sources))):
        pick_src = F.when(F.col(f"_ok{i}"), F.lit(sources[i])).otherwise(pick_src)
        pick_val = F.when(F.col(f"_ok{i}"), F.col(f"_v{i}")).otherwise(pick_val)
    out = wide.join(chosen, group)
    return out.select(*group, "name", pick_val.alias("int_value"), pick_src.alias("int_source"))
