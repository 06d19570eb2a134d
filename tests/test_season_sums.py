"""Sums per player season, over lines that are spread over many batches."""

import re

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_grouped_number
from tallyframe.operators import rollup

SCHEMA = (
    "line_id long, competition_id int, season string, source string, row_ord int, "
    "href string, headers array<string>, cells array<string>"
)
HEADERS = ["Rk", "Player", "Squad", "Nation", "Min", "Gls", "Sh%", "Gls", ""]


def line(i, player, squad, minutes, goals, rate, source="stats", nation=None):
    """A made-up line of a statistic table."""
    return i, 9, "2023-2024", source, i, f"/players/{player}/x", HEADERS, [str(i), f" {player} ", squad, nation, minutes, goals, rate, "1", "7"]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_season_goes_on_over_many_batches(spark, tiny_batches):
    rows = [line(i, "a1", ("Reds", "Blues", "")[i % 3], "1,000", "2", "N/a" if i % 2 else "50", nation="enENG" if i == 7 else None) for i in range(10)]
    rows += [line(20, "b2", "Reds", "95", "x", "")] + [line(30 + i, "b2", "Greens", "500", "3", "10", source="misc") for i in range(4)]
    table = rollup.season_table(spark.createDataFrame(rows * 2, SCHEMA).repartition(3), 90)
    a, b = table.orderBy("player_id").collect()
    assert (a.player, a.nation, a.teams, a.minutes) == ("a1", "ENG", "Reds, Blues", 10_000)
    assert a.stats == {"stats:Gls": 20, "stats:Gls#2": 10, "stats:Min": 10_000, "stats:Sh%": 50}
    assert (b.player, b.nation, b.teams, b.minutes) == ("b2", None, "Reds", 95)
    own = {"misc:Gls": 12, "misc:Gls#2": 4, "misc:Min": 2000, "misc:Sh%": 10}
    assert b.stats == own | {"stats:Gls": 0, "stats:Gls#2": 1, "stats:Min": 95, "stats:Sh%": None}
    assert all(keys == sorted(keys) for (keys,) in table.select(F.map_keys("stats")).collect())


def test_lines_are_added_up_without_a_row_per_cell_or_a_join(spark):
    table = rollup.season_table(spark.createDataFrame([line(1, "a1", "Reds", "100", "1", "5")], SCHEMA))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Generate|Join|Aggregate", plan)
