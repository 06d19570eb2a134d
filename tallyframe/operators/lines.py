"""Raw statistic rows: header-addressed cells, linked ids and row filters.

A raw row holds two parallel arrays, ``headers`` and ``cells``, exactly as a
crawler extracted them from one table.  Headers repeat (``Gls`` for totals and
again for per-90 rates), so a field is addressed by header name and
occurrence: ``H`` is the cell under the first header ``H`` and ``H#k`` the one
under the k-th.  Everything here is a built-in Spark expression; nothing
leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_ws

# Link pattern of a player cell; the id is the first run of word characters.
PLAYER_LINK = r"/players/(\w+)/"

# A table of raw rows is one (competition, season, source).
TABLE_KEY = ("competition_id", "season", "source")
# An entity season is one (competition, season, player).
ENTITY_KEY = ("competition_id", "season", "player_id")

# Headers that identify a row rather than measure anything.
IDENTITY_HEADERS = ("Rk", "Player", "Nation", "Pos", "Squad", "Age", "Born", "Matches")


def player_id(href: Column | str = "href") -> Column:
    """The id captured from a '/players/<id>/' link; null without one."""
    href = F.col(href) if isinstance(href, str) else href
    return F.nullif(F.regexp_extract(href, PLAYER_LINK, 1), F.lit(""))


def is_full_row(headers: str = "headers", cells: str = "cells") -> Column:
    """True when the row has one cell per header (drops short and one-cell rows)."""
    return F.size(F.col(cells)) == F.size(F.col(headers))


def cell(name: str, occurrence: int = 1, headers: str = "headers", cells: str = "cells") -> Column:
    """The cell under the ``occurrence``-th header equal to ``name``; null when absent."""
    h, c = F.col(headers), F.col(cells)
    if occurrence == 1:
        return F.get(c, F.array_position(h, F.lit(name)).cast("int") - 1)
    positions = F.filter(
        F.transform(h, lambda x, i: F.when(x == F.lit(name), i)),
        lambda p: p.isNotNull(),
    )
    return F.get(c, F.get(positions, occurrence - 1))


def numbered_headers(headers: str | Column = "headers", sep: str = "_") -> Column:
    """Headers with later repeats numbered: X, X<sep>2, X<sep>3; first occurrences stay."""
    h = F.col(headers) if isinstance(headers, str) else headers

    def rename(x: Column, i: Column) -> Column:
        # Most headers are first occurrences; only repeats pay for the count.
        first = F.array_position(h, x) == i + 1
        seen = F.size(F.filter(F.slice(h, 1, i + 1), lambda y: y == x))
        return F.when(first, x).when(seen > 1, F.concat(x, F.lit(sep), seen.cast("string"))).otherwise(x)

    return F.transform(h, rename)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Count a re-delivered line once.

    Copies share their ``line_id`` and are identical in every column, so a
    distinct over the selected raw columns equals a de-duplication by id.
    It plans as a hash aggregate with no aggregate buffer (array columns
    would force a sort-based ``first``), and filters on any of its columns
    are pushed below it into the scan.
    """
    return lines.distinct()


def data_lines(
    lines: DataFrame,
    source: str | None = None,
    linked: bool = True,
    full: bool = True,
    columns: Sequence[str] = ("line_id", "competition_id", "season", "source", "row_ord", "href", "headers", "cells"),
    by_entity: bool = False,
) -> DataFrame:
    """Lines that carry data: once per ``line_id``, optionally of one source,
    with one cell per header and a player link.

    Filters run before the de-duplication so that they reach the scan.
    ``columns`` must be raw columns of the lines table.  With ``by_entity``
    (linked lines only) all lines of an entity season are brought together
    first.  Copies of a line meet there, too, and so do all groups and joins
    by entity, so that the raw lines are the only thing that is shuffled.
    ``href`` is left out then: every reader of the lines needs the same
    columns, and Spark can share the shuffle between them.
    """
    df = lines.select(*columns)
    if source is not None:
        df = df.filter(F.col("source") == source)
    if full:
        df = df.filter(is_full_row())
    if linked:
        df = df.filter(F.col("href").rlike(PLAYER_LINK))
    if by_entity:
        return distinct_lines(df.withColumn("player_id", player_id()).drop("href").repartition(*ENTITY_KEY))
    df = distinct_lines(df)
    if linked:
        df = df.withColumn("player_id", player_id())
    return df


def player_cell(trimmed: bool = True) -> Column:
    """The cell under the first 'Player' header."""
    c = cell("Player")
    return trim_ws(c) if trimmed else c


def is_named_row() -> Column:
    """A Player cell that is present, non-empty and not a repeated header."""
    name = player_cell()
    return name.isNotNull() & (name != "") & (name != "Player")


def link_ids(lines: DataFrame) -> DataFrame:
    """Per distinct line: the linked player id and the trimmed Player cell text."""
    df = distinct_lines(lines.select("line_id", "href", "headers", "cells"))
    return df.select("line_id", player_id().alias("player_id"), player_cell().alias("player_text"))


def number_headers(lines: DataFrame) -> DataFrame:
    """Per distinct line: headers made unique by numbering later repeats (X, X_2, ...)."""
    df = distinct_lines(lines.select("line_id", "headers"))
    return df.select("line_id", numbered_headers("headers").alias("names"))


def drop_repeated_headers(lines: DataFrame) -> DataFrame:
    """Per full distinct line: keep only the first column of each header name."""
    df = distinct_lines(lines.select("line_id", "headers", "cells").filter(is_full_row()))
    zipped = F.arrays_zip(F.col("headers").alias("h"), F.col("cells").alias("c"))
    kept = F.filter(zipped, lambda z, i: F.array_position(F.col("headers"), z["h"]) == i + 1)
    # The kept pairs are one column, so both arrays are cut from the same list.
    return df.select("line_id", kept.alias("_kept")).select(
        "line_id", F.col("_kept.h").alias("headers"), F.col("_kept.c").alias("cells")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry no data, once per line id, with the first reason that applies.

    The reasons are a repeated header row, a number of cells that differs
    from the headers, and no link to a player.  Together with
    :func:`data_lines` this gives every line once.
    """
    df = lines.select("line_id", *TABLE_KEY, "row_ord", "href", "headers", "cells")
    linked = F.coalesce(F.col("href").rlike(PLAYER_LINK), F.lit(False))
    reason = (
        F.when(player_cell() == "Player", "header row")
        .when(~is_full_row(), "cell count")
        .otherwise("no player link")
    )
    return distinct_lines(df.where(~(is_full_row() & linked))).withColumn("reason", reason)


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Distinct lines whose Player cell is present, non-empty and not the header text."""
    df = distinct_lines(lines.select("line_id", "headers", "cells"))
    return df.filter(is_named_row()).select("line_id")


def project_fields(lines: DataFrame, source: str, fields: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Select and rename fields by header and occurrence, cells unchanged.

    ``fields`` holds ``(output_name, header, occurrence)``.  The key is the
    cell under 'Player', else under the first header containing 'Player'; a
    table where no row has either is rejected whole.
    """
    df = data_lines(lines, source=source, linked=False)
    has_exact = F.array_contains("headers", "Player")
    fuzzy_pos = F.array_position(
        F.transform("headers", lambda h: F.when(h.contains("Player"), F.lit(1)).otherwise(F.lit(0))), F.lit(1)
    )
    key = F.when(has_exact, cell("Player")).when(fuzzy_pos > 0, F.get(F.col("cells"), fuzzy_pos.cast("int") - 1))
    df = df.withColumn("_has_key", has_exact | (fuzzy_pos > 0)).withColumn("_key", key)
    tables = df.groupBy(*TABLE_KEY).agg(F.max("_has_key").alias("_table_ok")).filter("_table_ok")
    df = df.join(tables, list(TABLE_KEY), "left_semi")
    out = [F.col("line_id")]
    for name, header, occurrence in fields:
        out.append((F.col("_key") if header == "Player" else cell(header, occurrence)).alias(name))
    return df.select(*out)


def keep_known(lines: DataFrame) -> DataFrame:
    """Full lines whose trimmed Player name belongs to a linked line of the same table."""
    df = distinct_lines(
        lines.select("line_id", *TABLE_KEY, "href", "headers", "cells").filter(is_full_row())
    ).withColumn("name", player_cell())
    known = df.filter(F.col("href").rlike(PLAYER_LINK)).select(*TABLE_KEY, "name").filter(F.col("name").isNotNull())
    known = known.distinct()
    return df.join(known, [*TABLE_KEY, "name"], "left_semi").select("line_id", "name")


def fill_missing_minutes(lines: DataFrame) -> DataFrame:
    """Every linked general line gets a minute count; unreadable or missing is 0."""
    from tallyframe.functions.numbers import parse_integer

    df = data_lines(lines, source="stats")
    return df.select("line_id", parse_integer(cell("Min"), default=0).alias("minutes"))


def grouped_minutes(lines: DataFrame) -> DataFrame:
    """Minutes of every full general line as a double; failures give 0."""
    from tallyframe.functions.numbers import parse_grouped_number

    df = data_lines(lines, source="stats", linked=False)
    return df.select("line_id", parse_grouped_number(cell("Min"), default=0.0).alias("minutes"))


def goals_plus_assists(lines: DataFrame) -> DataFrame:
    """Derived feature goals + assists per linked general line; null if either is unreadable."""
    from tallyframe.functions.numbers import parse_integer, sum_features

    df = data_lines(lines, source="stats")
    return df.select("line_id", sum_features(parse_integer(cell("Gls")), parse_integer(cell("Ast"))).alias("gls_ast"))
