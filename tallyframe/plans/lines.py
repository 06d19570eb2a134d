"""Jobs over raw statistic rows (``stat_lines``).

Each row of ``stat_lines`` is one row of one statistic table as a crawler
extracted it: parallel ``headers`` and ``cells`` arrays, the player cell's
link, the table it came from (competition, season, source) and its position.
These jobs address cells by header, extract ids, drop junk rows, and roll
stints up per player.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import audit, lines, merging, rollup
from tallyframe.plans import football
from tallyframe.plans import sqlparts as Q
from tallyframe.session import checkpoint_dir
from tallyframe.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_lines")


def link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each line's linked player id and trimmed Player cell."""
    return lines.link_ids(_lines(spark, root))


def number_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each line's headers with later repeats numbered (Gls, Gls_2)."""
    return lines.number_headers(_lines(spark, root))


def drop_repeated_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each full line reduced to the first column of every header name."""
    return lines.drop_repeated_headers(_lines(spark, root))


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Identity and playing-time fields of general lines, by header and occurrence."""
    return lines.project_fields(_lines(spark, root), "stats", football.GENERAL_FIELDS)


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept after removing blank-key and repeated-header rows."""
    return lines.drop_header_rows(_lines(spark, root))


def keep_known(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose name belongs to a linked player of the same table."""
    return lines.keep_known(_lines(spark, root))


def attach_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Named rows given the extracted ids by position, per table."""
    return audit.attach_by_position(_lines(spark, root))


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of every linked general line, missing as 0."""
    return lines.fill_missing_minutes(_lines(spark, root))


def parse_grouped_number(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of every full general line parsed from '2,238', failures as 0."""
    return lines.grouped_minutes(_lines(spark, root))


def sum_features(spark: SparkSession, root: str) -> DataFrame:
    """Goals plus assists per linked general line."""
    return lines.goals_plus_assists(_lines(spark, root))


def above_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons with more than 900 summed minutes."""
    return rollup.above_threshold(_lines(spark, root), 900)


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    """General stints rolled up per player season: counts summed, rates averaged."""
    return rollup.consolidate(_lines(spark, root), football.GENERAL_SUMS, football.GENERAL_MEANS)


def concat_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each player season's distinct teams in order of first appearance."""
    return rollup.concat_distinct(_lines(spark, root))


def first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """First non-missing nation, position and birth year per player season."""
    return rollup.first_identity(_lines(spark, root), football.IDENTITY_FIELDS)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Name, team and position of every name repeated within a table."""
    return audit.duplicate_report(_lines(spark, root))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing source tables and missing expected headers per competition season."""
    return audit.coverage_report(_lines(spark, root), football.SOURCES, football.EXPECTED_HEADERS)


def join_sources(spark: SparkSession, root: str) -> DataFrame:
    """One headline roll-up per source attached to each general player season."""
    return rollup.join_sources(_lines(spark, root), football.SOURCE_ROLLUPS)


def merge_first_source(spark: SparkSession, root: str) -> DataFrame:
    """Interceptions per cleaned name, taken whole from the first source that has them."""
    return rollup.merge_first_source(_lines(spark, root), ("Int", 1), football.INTERCEPTION_SOURCES)


def merge_sources_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One row per regular player's name with every column of all sources, each column taken whole from one source."""
    return merging.merge_sources(_lines(spark, root), football.SOURCES).players


def unsupplied_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns that no source could supply when the sources of a competition season were merged by name."""
    return merging.merge_sources(_lines(spark, root), football.SOURCES).unsupplied


def rejected_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every line that carries no data to a table of its own, with the reason, and return that table.

    Without ``path`` the table goes to a new folder under the session's
    checkpoint folder.
    """
    target = path or f"{checkpoint_dir(spark)}/rejected-lines-{uuid.uuid4().hex}"
    lines.rejected_lines(_lines(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the numeric statistic columns in header order."""
    return audit.numeric_features(_lines(spark, root))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per source, which statistic columns hold any value."""
    return audit.drop_empty_columns(_lines(spark, root))


# --- the same results restated in DuckDB SQL, for tests ---------------------------------

_KEY = "competition_id, season, player_id"
_ORD = "(row_ord, line_id)"

LINK_IDS_SQL = f"""
SELECT line_id, {Q.PLAYER_ID} AS player_id, {Q.trim(Q.cell('Player'))} AS player_text
FROM {Q.lines()}
"""

DROP_HEADER_ROWS_SQL = f"""
SELECT line_id FROM {Q.lines()}
WHERE {Q.cell('Player')} IS NOT NULL AND {Q.trim(Q.cell('Player'))} NOT IN ('', 'Player')
"""

FILL_MISSING_SQL = f"SELECT line_id, coalesce({Q.whole(Q.cell('Min'))}, 0) AS minutes FROM {Q.data_lines()}"

PARSE_GROUPED_NUMBER_SQL = f"""
SELECT line_id, coalesce({Q.grouped(Q.cell('Min'))}, 0.0) AS minutes
FROM {Q.lines(f"{Q.FULL} AND source = 'stats'")}
"""

SUM_FEATURES_SQL = f"SELECT line_id, {Q.whole(Q.cell('Gls'))} + {Q.whole(Q.cell('Ast'))} AS gls_ast FROM {Q.data_lines()}"

ABOVE_THRESHOLD_SQL = f"""
SELECT {_KEY}, CAST(sum(coalesce({Q.whole(Q.cell('Min'))}, 0)) AS BIGINT) AS minutes
FROM {Q.data_lines()} GROUP BY ALL HAVING sum(coalesce({Q.whole(Q.cell('Min'))}, 0)) > 900
"""

CONSOLIDATE_SQL = f"""
SELECT {_KEY},
  coalesce(sum({Q.grouped(Q.cell('MP'))}), 0.0) AS matches,
  coalesce(sum({Q.grouped(Q.cell('Min'))}), 0.0) AS minutes,
  coalesce(sum({Q.grouped(Q.cell('Gls'))}), 0.0) AS goals,
  coalesce(sum({Q.grouped(Q.cell('xG'))}), 0.0) AS xg,
  avg({Q.grouped(Q.cell('Gls', 2))}) AS gls_per90,
  avg({Q.grouped(Q.cell('xG', 2))}) AS xg_per90
FROM {Q.data_lines()} GROUP BY ALL
"""

CONCAT_DISTINCT_SQL = f"""
WITH d AS (SELECT *, {Q.cell('Squad')} AS squad FROM {Q.data_lines()}),
f AS (SELECT {_KEY}, squad, min({_ORD}) AS first FROM d WHERE squad IS NOT NULL AND squad <> '' GROUP BY ALL),
t AS (SELECT {_KEY}, string_agg(squad, ', ' ORDER BY first) AS teams FROM f GROUP BY ALL)
SELECT k.competition_id, k.season, k.player_id, coalesce(t.teams, '') AS teams
FROM (SELECT DISTINCT {_KEY} FROM d) k LEFT JOIN t USING (competition_id, season, player_id)
"""


def _first_non_missing(header: str) -> str:
    v = Q.trim(Q.cell(header))
    return f"arg_min({v}, CASE WHEN {v} IS NOT NULL AND {v} NOT IN ('', 'N/a') THEN {_ORD} END)"


FIRST_NON_NULL_SQL = f"""
SELECT {_KEY}, {_first_non_missing('Nation')} AS nation, {_first_non_missing('Pos')} AS position,
       {_first_non_missing('Born')} AS born
FROM {Q.data_lines()} GROUP BY ALL
"""

DUPLICATE_REPORT_SQL = f"""
WITH l AS (SELECT competition_id, season, source, {Q.trim(Q.cell('Player'))} AS name, {Q.cell('Squad')} AS squad,
                  {Q.cell('Pos')} AS position
           FROM {Q.lines(Q.FULL)}
           WHERE {Q.cell('Player')} IS NOT NULL AND {Q.trim(Q.cell('Player'))} NOT IN ('', 'Player')),
r AS (SELECT competition_id, season, source, name FROM l GROUP BY ALL HAVING count(*) > 1)
SELECT DISTINCT l.* FROM l JOIN r USING (competition_id, season, source, name)
"""

COVERAGE_REPORT_SQL = """
WITH g AS (SELECT DISTINCT competition_id, season FROM stat_lines),
s AS (SELECT unnest(['stats', 'keepers', 'shooting', 'passing', 'gca', 'defense', 'possession', 'misc']) AS source),
present AS (SELECT DISTINCT competition_id, season, source FROM stat_lines),
missing_tables AS (
  SELECT g.competition_id, g.season, s.source, CAST(NULL AS VARCHAR) AS header FROM g, s
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.competition_id = g.competition_id AND p.season = g.season
                    AND p.source = s.source)),
needed AS (
  SELECT p.*, unnest(CASE WHEN p.source = 'stats' THEN ['Player', 'Squad', 'Matches', 'Min']
                          ELSE ['Player', 'Squad', 'Matches'] END) AS header FROM present p),
seen AS (SELECT DISTINCT competition_id, season, source, unnest(headers) AS header FROM stat_lines)
SELECT * FROM missing_tables
UNION ALL
SELECT n.* FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.competition_id = n.competition_id AND x.season = n.season
                  AND x.source = n.source AND x.header = n.header)
"""


def _source_rollup(name: str, source: str, header: str, k: int, how: str) -> str:
    v = f"CASE WHEN source = '{source}' THEN {Q.grouped(Q.cell(header, k))} END"
    if how == "sum":
        return f"CASE WHEN bool_or(source = '{source}') THEN coalesce(sum({v}), 0.0) END AS {name}"
    return f"avg({v}) AS {name}"


JOIN_SOURCES_SQL = f"""
SELECT {_KEY}, {', '.join(_source_rollup(*r) for r in football.SOURCE_ROLLUPS)}
FROM {Q.data_lines(None)} GROUP BY ALL HAVING bool_or(source = 'stats')
"""

KEEP_KNOWN_SQL = f"""
WITH l AS (SELECT line_id, competition_id, season, source, href, {Q.trim(Q.cell('Player'))} AS name
           FROM {Q.lines(Q.FULL)}),
k AS (SELECT DISTINCT competition_id, season, source, name FROM l WHERE {Q.LINKED} AND name IS NOT NULL)
SELECT line_id, name FROM l JOIN k USING (competition_id, season, source, name)
"""

NUMBER_HEADERS_SQL = f"""
SELECT line_id, list_transform(generate_series(1, len(headers)), lambda i:
  CASE WHEN len(list_filter(headers[1:i], lambda y: y = headers[i])) > 1
       THEN headers[i] || '_' || CAST(len(list_filter(headers[1:i], lambda y: y = headers[i])) AS VARCHAR)
       ELSE headers[i] END) AS names
FROM {Q.lines()}
"""

DROP_REPEATED_HEADERS_SQL = f"""
WITH l AS (SELECT line_id, headers, cells,
                  list_filter(generate_series(1, len(headers)), lambda i: list_position(headers, headers[i]) = i) AS keep
           FROM {Q.lines(Q.FULL)})
SELECT line_id, list_transform(keep, lambda i: headers[i]) AS headers, list_transform(keep, lambda i: cells[i]) AS cells
FROM l
"""

ATTACH_BY_POSITION_SQL = f"""
WITH l AS {Q.lines()},
r AS (SELECT line_id, competition_id, season, source,
             row_number() OVER (PARTITION BY competition_id, season, source ORDER BY row_ord, line_id) AS n
      FROM l WHERE {Q.FULL} AND {Q.cell('Player')} IS NOT NULL AND {Q.trim(Q.cell('Player'))} NOT IN ('', 'Player')),
i AS (SELECT competition_id, season, source, {Q.PLAYER_ID} AS player_id,
             row_number() OVER (PARTITION BY competition_id, season, source ORDER BY row_ord, line_id) AS n
      FROM l WHERE {Q.PLAYER_ID} IS NOT NULL),
ok AS (SELECT competition_id, season, source FROM
         (SELECT competition_id, season, source, count(*) AS c FROM r GROUP BY ALL) a
         JOIN (SELECT competition_id, season, source, count(*) AS c FROM i GROUP BY ALL) b
         USING (competition_id, season, source) WHERE a.c = b.c)
SELECT r.line_id, i.player_id FROM r JOIN ok USING (competition_id, season, source)
JOIN i USING (competition_id, season, source, n)
"""

PROJECT_FIELDS_SQL = f"""
WITH l AS (SELECT *,
             CASE WHEN list_contains(headers, 'Player') THEN {Q.cell('Player')}
                  ELSE cells[list_position(list_transform(headers, lambda h: contains(h, 'Player')), TRUE)] END AS k,
             list_contains(headers, 'Player') OR list_bool_or(list_transform(headers, lambda h: contains(h, 'Player'))) AS has_key
           FROM {Q.lines(f"{Q.FULL} AND source = 'stats'")}),
ok AS (SELECT competition_id, season, source FROM l GROUP BY ALL HAVING bool_or(has_key))
SELECT line_id, k AS player, {', '.join(f"{Q.cell(h, n)} AS {name}" for name, h, n in football.GENERAL_FIELDS if h != 'Player')}
FROM l JOIN ok USING (competition_id, season, source)
"""

_STAT_COLUMNS = f"""
cols AS (
  SELECT source, n AS feature, i - 1 AS pos, c AS cell FROM (
    SELECT source, headers, unnest(generate_series(1, len(headers))) AS i,
           cells FROM {Q.data_lines(None)})
  CROSS JOIN LATERAL (SELECT headers[i] AS h, cells[i] AS c,
    CASE WHEN len(list_filter(headers[1:i], lambda y: y = headers[i])) > 1
         THEN headers[i] || '#' || CAST(len(list_filter(headers[1:i], lambda y: y = headers[i])) AS VARCHAR)
         ELSE headers[i] END AS n)
  WHERE h NOT IN ('Rk', 'Player', 'Nation', 'Pos', 'Squad', 'Age', 'Born', 'Matches') AND {Q.trim('h')} <> '')
"""

NUMERIC_FEATURES_SQL = f"""
WITH {_STAT_COLUMNS},
t AS (SELECT source, feature, pos, {Q.trim("replace(cell, ',', '')")} AS x, cell FROM cols),
a AS (SELECT source, feature, min(pos) AS pos,
             count(*) FILTER (WHERE cell IS NOT NULL AND x <> '' AND x <> 'N/a' AND regexp_full_match(x, '{Q.DECIMAL}')) AS good,
             count(*) FILTER (WHERE cell IS NOT NULL AND x <> '' AND x <> 'N/a' AND NOT regexp_full_match(x, '{Q.DECIMAL}')) AS bad
      FROM t GROUP BY ALL)
SELECT source, feature, CAST(row_number() OVER (PARTITION BY source ORDER BY pos, feature) - 1 AS INTEGER) AS feature_ord
FROM a WHERE good > 0 AND bad = 0
"""

DROP_EMPTY_COLUMNS_SQL = f"""
WITH {_STAT_COLUMNS}
SELECT source, feature, bool_or({Q.grouped('cell')} IS NOT NULL) AS kept FROM cols GROUP BY ALL
"""

MERGE_FIRST_SOURCE_SQL = f"""
WITH l AS (SELECT competition_id, season, source,
                  coalesce(regexp_replace({Q.trim(Q.cell('Player'))}, '[^\\p{{L}}\\p{{Nd}}_{Q.WS[1:-1]}]', '', 'g'), '') AS name,
                  (row_ord, line_id) AS o, {Q.grouped(Q.cell('Int'))} AS v
           FROM {Q.lines(f"{Q.FULL} AND source IN ('stats', 'defense', 'misc')")} WHERE {Q.cell('Player')} IS NOT NULL),
f AS (SELECT competition_id, season, source, name, arg_min({{'v': v}}, o).v AS v FROM l GROUP BY ALL),
w AS (SELECT competition_id, season, name,
             max(v) FILTER (WHERE source = 'defense') AS d, max(v) FILTER (WHERE source = 'misc') AS m
      FROM f GROUP BY ALL HAVING bool_or(source = 'stats')),
c AS (SELECT competition_id, season, bool_or(d IS NOT NULL) AS okd, bool_or(m IS NOT NULL) AS okm FROM w GROUP BY ALL)
SELECT competition_id, season, name,
       CASE WHEN okd THEN d WHEN okm THEN m END AS int_value,
       CASE WHEN okd THEN 'defense' WHEN okm THEN 'misc' END AS int_source
FROM w JOIN c USING (competition_id, season)
"""
