"""The season table and the reports built on it.

The season table has one row per (competition, season, player) with more
than 90 summed minutes: identity fields, the teams played for, minutes and a
map of every statistic of every source rolled up over the player's stints.
Leaderboards, the first-name order and the missing-value audit read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import audit, ranking, rollup
from tallyframe.operators.group_clusters import GroupClusters, cluster_groups
from tallyframe.operators.ordering import stacked, top_k
from tallyframe.operators.similarity import nearest_in_group, scaled_features
from tallyframe.plans import football
from tallyframe.plans import sqlparts as Q
from tallyframe.session import checkpoint_dir, cut_lineage
from tallyframe.sources import csv
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import write_texts

GROUP = ["competition_id", "season"]

# Display names of the fixed columns of the season CSV.
DISPLAY_NAMES = {
    "competition_id": "Competition",
    "season": "Season",
    "player_id": "Player_ID",
    "player": "Player",
    "nation": "Nation",
    "position": "Position",
    "age": "Age",
    "teams": "Team",
    "minutes": "Minutes",
}


def season_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per player season above 90 minutes with every statistic rolled up."""
    return rollup.season_table(read_table(spark, root, "stat_lines"), 90)


def season_table_report(spark: SparkSession, root: str) -> DataFrame:
    """The season table and its two audits in one table of three sections.

    ``player`` has the season table's rows, ``missing`` the statistics that
    more than half of them lack, and ``absent`` the sources and expected
    headers that a competition season does not have.
    """
    raw = read_table(spark, root, "stat_lines")
    table = cut_lineage(rollup.season_table(raw, 90))
    missing = audit.missing_audit(table, 50.0).withColumnRenamed("statistic", "item")
    absent = audit.coverage_report(raw, football.SOURCES, football.EXPECTED_HEADERS)
    sections = [
        table.withColumnRenamed("player_id", "item").withColumn("section", F.lit("player")),
        missing.withColumn("section", F.lit("missing")),
        absent.select(*GROUP, F.concat_ws(":", "source", "header").alias("item"), F.lit("absent").alias("section")),
    ]
    return stacked(sections).select(
        "section", *GROUP, "item", "player", "nation", "position", "age", "teams", "minutes", "stats", "missing", "pct"
    )


def season_players(spark: SparkSession, root: str) -> DataFrame:
    """The season table's rows with identity fields and minutes only, from general-source lines."""
    return rollup.season_players(read_table(spark, root, "stat_lines"), 90)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top three and bottom three players on every statistic of each competition season."""
    return ranking.leaderboard(season_table(spark, root), 3)


def leaderboard_report(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard as numbered text lines per statistic block."""
    return ranking.leaderboard_report(leaderboard(spark, root))


def leaderboard_text_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write each competition season's leaderboard as one text file and return the files' lines.

    Without ``path`` the files go to a new folder under the session's
    checkpoint folder.
    """
    target = path or f"{checkpoint_dir(spark)}/leaderboards-{uuid.uuid4().hex}"
    lines = cut_lineage(ranking.leaderboard_lines(leaderboard(spark, root), 3))
    write_texts(lines, target, ranking.GROUP)
    return lines


def sort_by_first_name(spark: SparkSession, root: str) -> DataFrame:
    """Players of each competition season ranked by first name, ties by id."""
    return ranking.sort_by_first_name(season_players(spark, root))


def missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Statistics missing in more than half of the season rows."""
    return audit.missing_audit(season_table(spark, root), 50.0)


def season_csv_frame(season: DataFrame) -> DataFrame:
    """The season table flattened for CSV: display names, one column per statistic.

    The statistic names are gathered to the driver to build the projection;
    their number is bounded by the headers of the source tables, not by rows.
    """
    names = [r[0] for r in season.select(F.explode(F.map_keys("stats"))).distinct().orderBy(F.col("col")).collect()]
    fixed = [F.col(c).alias(DISPLAY_NAMES[c]) for c in DISPLAY_NAMES]
    stats = [F.col("stats")[n].alias(n) for n in names]
    return season.select(*fixed, *stats)


def write_season_csv(
    spark: SparkSession, root: str, path: str | None = None, null_token: str = "N/a", bom: bool = True
) -> DataFrame:
    """Write the season table as headed CSV and read the written lines back.

    Without ``path`` the file goes to a new folder under the session's
    checkpoint folder.  Returns the written text, one row per line.
    """
    target = path or f"{checkpoint_dir(spark)}/season-csv-{uuid.uuid4().hex}"
    # The columns are known only after a look at all rows, so the table is made once and read twice.
    frame = season_csv_frame(cut_lineage(season_table(spark, root)))
    csv.write_csv(frame, target, null_token=null_token, bom=bom)
    return spark.read.text(target)


def write_csv(spark: SparkSession, root: str, path: str | None = None, null_token: str = "N/A", bom: bool = False) -> DataFrame:
    """Write the valuation table as headed CSV and read it back as a table."""
    target = path or f"{checkpoint_dir(spark)}/player-values-csv-{uuid.uuid4().hex}"
    csv.write_csv(read_table(spark, root, "player_values"), target, null_token=null_token, bom=bom)
    return csv.read_csv(spark, target, null_tokens=(null_token,))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar players of the same competition season for every player, by scaled statistics."""
    players = cut_lineage(scaled_features(season_table(spark, root).select(*GROUP, "player_id", "player", "stats"), GROUP))
    found = nearest_in_group(players, GROUP, "player_id", "features", 5, "player")
    return found.select(
        *GROUP, "player_id", F.col("similar_key").alias("similar_id"), F.col("similar_label").alias("similar_player"), "rank", "distance"
    )


def _segments(season: DataFrame) -> GroupClusters:
    features = scaled_features(season.select(*GROUP, "player_id", "stats"), GROUP)
    return cluster_groups(features, GROUP, "player_id")


def segment_players(spark: SparkSession, root: str) -> DataFrame:
    """Regular players of each competition season clustered on scaled statistics, with a 2-D map."""
    return _segments(season_table(spark, root)).rows.select(*GROUP, "player_id", "k", "cluster", "pc1", "pc2")


def segment_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every cluster count tried per competition season: its sum of squares, silhouette and whether it was chosen."""
    return _segments(season_table(spark, root)).sweep


def segment_players_report(spark: SparkSession, root: str) -> DataFrame:
    """Segments with their description in one table of three sections.

    ``player`` has each player's cluster and place on the map, ``cluster`` the
    size, mean statistics (neither filled nor scaled), first three members and
    top scorer of each cluster, and ``sweep`` every cluster count tried.
    """
    table = cut_lineage(season_table(spark, root).select(*GROUP, "player_id", "stats"))
    fit = _segments(table)
    players = cut_lineage(fit.rows)
    chosen = players.select(*GROUP, "k").distinct()
    cluster = [*GROUP, "cluster"]

    joined = players.select(*cluster, "player_id").join(table, [*GROUP, "player_id"])
    goals = F.col("stats")["stats:Gls"]
    sizes = joined.groupBy(*cluster).agg(
        F.count("*").alias("size"), F.min_by("player_id", F.struct(goals.isNull(), -goals, "player_id")).alias("top_scorer")
    )
    heads = top_k(players.select(*cluster, "player_id"), cluster, [F.col("player_id")], 3)
    heads = heads.groupBy(*cluster).agg(F.array_sort(F.collect_list("player_id")).alias("first_members"))
    entries = joined.select(*cluster, F.explode("stats").alias("name", "value"))
    known = entries.where("value IS NOT NULL").select(*GROUP, "name").distinct()
    means = entries.groupBy(*cluster, "name").agg(F.avg("value").alias("mean"))
    profile = sizes.select(*cluster).join(known, GROUP).join(means, [*cluster, "name"], "left")
    profile = profile.groupBy(*cluster).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "mean")))).alias("profile"))
    clusters = sizes.join(heads, cluster).join(profile, cluster, "left").join(chosen, GROUP)

    sections = [
        players.select(F.lit("player").alias("section"), *cluster, F.col("player_id").alias("item"), "k", "pc1", "pc2"),
        clusters.select(
            F.lit("cluster").alias("section"), *cluster, F.col("cluster").cast("string").alias("item"), "k", "size", "profile", "first_members", "top_scorer"
        ),
        fit.sweep.select(*GROUP, F.col("k").cast("string").alias("item"), "wcss", "silhouette")
        .join(chosen, GROUP)
        .withColumn("section", F.lit("sweep")),
    ]
    return stacked(sections).select(
        "section", *GROUP, "item", "k", "cluster", "pc1", "pc2", "size", "profile", "first_members", "top_scorer", "wcss", "silhouette"
    )


# --- the same results restated in DuckDB SQL, for tests ---------------------------------

_IDENTITY = "('Rk', 'Player', 'Nation', 'Pos', 'Squad', 'Age', 'Born', 'Matches')"
_NUMBERED = (
    "CASE WHEN len(list_filter(headers[1:i], lambda y: y = headers[i])) > 1 "
    "THEN headers[i] || '#' || CAST(len(list_filter(headers[1:i], lambda y: y = headers[i])) AS VARCHAR) "
    "ELSE headers[i] END"
)

# The season table as CTEs: ``season`` (one row per player season above 90
# minutes) and ``season_stats`` (its statistics in long form).
SEASON_CTES = f"""
d AS (SELECT *, {Q.PLAYER_ID} AS player_id
      FROM {Q.lines(f"{Q.FULL} AND {Q.LINKED} AND list_contains(headers, 'Player')")}),
e AS (SELECT competition_id, season, player_id, source, headers[i] AS h, {_NUMBERED} AS n, cells[i] AS c
      FROM (SELECT *, unnest(generate_series(1, len(headers))) AS i FROM d)),
season_stats_all AS (
  SELECT competition_id, season, player_id, source || ':' || n AS statistic,
         CASE WHEN bool_or(contains(h, '%') OR contains(h, '/') OR suffix(h, '90') OR h = 'Dist')
              THEN avg({Q.grouped('c')}) ELSE coalesce(sum({Q.grouped('c')}), 0.0) END AS value
  FROM e WHERE h NOT IN {_IDENTITY} AND {Q.trim('h')} <> ''
  GROUP BY ALL),
s AS (SELECT *, (row_ord, line_id) AS o, {Q.trim(Q.cell('Player'))} AS p, {Q.cell('Pos')} AS pos,
             {Q.age(Q.cell('Age'))} AS a,
             nullif(regexp_replace({Q.cell('Nation')}, '[^\\p{{Lu}}]', '', 'g'), '') AS nat,
             {Q.cell('Squad')} AS squad, coalesce({Q.whole(Q.cell('Min'))}, 0) AS m
      FROM d WHERE source = 'stats'),
ident AS (SELECT competition_id, season, player_id,
                 arg_min(p, CASE WHEN p IS NOT NULL THEN o END) AS player,
                 arg_min(nat, CASE WHEN nat IS NOT NULL THEN o END) AS nation,
                 arg_min(pos, CASE WHEN pos IS NOT NULL THEN o END) AS position,
                 arg_min(a, CASE WHEN a IS NOT NULL THEN o END) AS age,
                 CAST(sum(m) AS BIGINT) AS minutes
          FROM s GROUP BY ALL),
tf AS (SELECT competition_id, season, player_id, squad, min(o) AS first FROM s
       WHERE squad IS NOT NULL AND squad <> '' GROUP BY ALL),
teams AS (SELECT competition_id, season, player_id, string_agg(squad, ', ' ORDER BY first) AS teams FROM tf GROUP BY ALL),
season AS (SELECT i.*, coalesce(t.teams, '') AS teams FROM ident i
           LEFT JOIN teams t USING (competition_id, season, player_id) WHERE i.minutes > 90),
season_stats AS (SELECT x.* FROM season_stats_all x JOIN season USING (competition_id, season, player_id))
"""

LEADERBOARD_SQL = f"""
WITH {SEASON_CTES},
v AS (SELECT x.*, season.player, season.teams FROM season_stats x JOIN season USING (competition_id, season, player_id)),
top AS (SELECT *, 'top' AS side, row_number() OVER (PARTITION BY competition_id, season, statistic
                                                   ORDER BY value DESC, player_id) AS rank FROM v WHERE value IS NOT NULL),
bottom AS (SELECT *, 'bottom' AS side, row_number() OVER (PARTITION BY competition_id, season, statistic
                                                          ORDER BY value ASC, player_id) AS rank FROM v WHERE value IS NOT NULL),
empty AS (SELECT competition_id, season, statistic FROM v GROUP BY ALL HAVING count(value) = 0)
SELECT competition_id, season, statistic, side, CAST(rank AS INTEGER) AS rank, player_id, player, teams, value
FROM (SELECT * FROM top WHERE rank <= 3 UNION ALL SELECT * FROM bottom WHERE rank <= 3)
UNION ALL
SELECT competition_id, season, statistic, NULL, NULL, NULL, NULL, NULL, NULL FROM empty
"""

# Values are rounded half away from zero from their shortest decimal text (as
# Spark's round does), hence the detour through VARCHAR and DECIMAL; values too
# large for the DECIMAL have no fraction left and are rounded as they are.
LEADERBOARD_REPORT_SQL = f"""
WITH board AS ({LEADERBOARD_SQL}),
blocks AS (SELECT competition_id, season, statistic, 'Statistic: ' || statistic AS title,
                  count(*) FILTER (WHERE side = 'top') AS n_top
           FROM board GROUP BY ALL)
SELECT competition_id, season, statistic, 1 AS line_no, title AS line FROM blocks
UNION ALL
SELECT competition_id, season, statistic, 2, repeat('-', length(title) + 2) FROM blocks
UNION ALL
SELECT b.competition_id, b.season, b.statistic,
       CAST(CASE WHEN b.side IS NULL THEN 3 WHEN b.side = 'top' THEN b.rank + 2 ELSE b.rank + 2 + k.n_top END AS INTEGER),
       CASE WHEN b.side IS NULL THEN 'No data available'
            ELSE b.player || ' (' || b.teams || '): '
                 || format('{{:.2f}}', coalesce(CAST(round(TRY_CAST(CAST(b.value AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE),
                                          round(b.value, 2))) END
FROM board b JOIN blocks k USING (competition_id, season, statistic)
"""

SORT_BY_FIRST_NAME_SQL = f"""
WITH {SEASON_CTES},
f AS (SELECT competition_id, season, player_id,
             CASE WHEN player IS NULL OR regexp_extract(player, '{Q.NON_WS}+', 0) = '' THEN 'Unknown'
                  ELSE regexp_extract(player, '{Q.NON_WS}+', 0) END AS first_name FROM season)
SELECT *, row_number() OVER (PARTITION BY competition_id, season ORDER BY first_name, player_id) AS rank FROM f
"""

MISSING_AUDIT_SQL = f"""
WITH {SEASON_CTES},
c AS (SELECT statistic, count(value) AS present FROM season_stats GROUP BY statistic),
n AS (SELECT count(*) AS rows FROM season)
SELECT statistic, CAST(rows - present AS BIGINT) AS missing, 100.0 * (rows - present) / rows AS pct
FROM c, n WHERE 100.0 * (rows - present) / rows > 50
"""

SEASON_PLAYERS_SQL = f"""
WITH {SEASON_CTES}
SELECT competition_id, season, player_id, player, nation, position, age, minutes FROM season
"""

SEASON_TABLE_SQL = f"""
WITH {SEASON_CTES},
m AS (SELECT competition_id, season, player_id, map_from_entries(list((statistic, value))) AS stats
      FROM season_stats GROUP BY ALL)
SELECT s.competition_id, s.season, s.player_id, s.player, s.nation, s.position, s.age, s.teams, s.minutes,
       coalesce(m.stats, MAP {{}}) AS stats
FROM season s LEFT JOIN m USING (competition_id, season, player_id)
"""


def season_table_to_parquet(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the season table as Parquet partitioned by competition and season; returns it read back."""
    rollup.write_season_table(season_table(spark, root), path)
    return spark.read.parquet(path)
