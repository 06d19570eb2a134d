"""Spread of every statistic of a season over its players and over each team's players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_ws
from tallyframe.operators.lines import cell
from tallyframe.operators.rollup import KEY, season_identity, season_lines, stat_entries

STATISTIC = ["competition_id", "season", "statistic"]


def team_statistics(stat_lines: DataFrame, min_minutes: int = 90) -> DataFrame:
    """Players, median, mean and deviation per statistic: over all (``team`` null) and per team, with the teams' rank.

    Players are those of the season table.  A player of several teams counts
    in each with the lines played there; lines without a team count only over
    all.  Both roll-ups come from the same partial sums, so lines are read and
    shuffled once.  Teams rank by mean, highest first.
    """
    lines = season_lines(stat_lines)
    regular = season_identity(lines, F.col("source") == "stats").where(F.col("minutes") > min_minutes).select(*KEY)
    squad = trim_ws(cell("Squad"))
    lines = lines.withColumn("team", F.when(~squad.isin("", "N/a"), squad))
    parts = stat_entries(lines, carried=["team"]).groupBy(*KEY, "stat", "team").agg(
        F.sum("value").alias("total"), F.count("value").alias("n"), F.max("averaged").alias("averaged")
    )
    parts = parts.join(regular, KEY, "left_semi").withColumnRenamed("stat", "statistic")
    # Each part counts for its team and, under no team, for the whole season.
    scope = F.explode(F.when(F.col("team").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False))))
    parts = parts.withColumn("overall", scope).withColumn("team", F.when(~F.col("overall"), F.col("team")))
    total, n = F.sum("total"), F.sum("n")
    value = F.when(F.max("averaged"), F.try_divide(total, n)).otherwise(F.coalesce(total, F.lit(0.0)))
    values = parts.groupBy(*KEY, "statistic", "team").agg(value.alias("value")).where("value IS NOT NULL")
    summary = values.groupBy(*STATISTIC, "team").agg(
        F.count("*").alias("players"),
        F.median("value").alias("median"),
        F.avg("value").alias("mean"),
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.stddev_pop("value")).alias("stddev"),
    )
    order = Window.partitionBy(*STATISTIC, F.col("team").isNull()).orderBy(F.round("mean", 6).desc(), "team")
    return summary.select(
        F.col("competition_id").cast("int"),
        *("season", "statistic", "team", "players", "median", "mean", "stddev"),
        F.when(F.col("team").isNotNull(), F.row_number().over(order)).alias("rank"),
    )
