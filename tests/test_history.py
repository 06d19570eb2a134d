"""Careers, spells, progress, team statistics and table changes against plain Python."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_money
from tallyframe.operators import history, rollup
from tallyframe.operators.team_statistics import team_statistics
from tallyframe.plans.history import valued_players
from tallyframe.sources.tables import read_table

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
IDENTITY = ("Rk", "Player", "Nation", "Pos", "Squad", "Age", "Born", "Matches")


def read_number(text):
    text = (text or "").replace(",", "").strip()
    return float(text) if NUMBER.fullmatch(text) else None


def given(text):
    text = (text or "").strip()
    return None if text in ("", "N/a") else text


def plain_lines(spark, root):
    """Data lines with their player and cells by numbered header."""
    for r in {r.line_id: r for r in read_table(spark, root, "stat_lines").collect()}.values():
        link = re.search(r"/players/(\w+)/", r.href or "")
        if link and len(r.cells) == len(r.headers) and "Player" in r.headers:
            seen, fields = defaultdict(int), {}
            for h, c in zip(r.headers, r.cells):
                seen[h] += 1
                fields[h if seen[h] == 1 else f"{h}#{seen[h]}"] = (h, c)
            yield r, link[1], fields


def test_careers_equal_a_plain_count(spark, sf0001):
    lines = [(r, p, f) for r, p, f in plain_lines(spark, sf0001) if r.source == "stats"]
    lines.sort(key=lambda x: (x[0].season, x[0].competition_id, x[0].row_ord, x[0].line_id))
    names, teams, minutes, goals = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(float)), defaultdict(float)
    last = {}
    for r, player, fields in lines:
        cell = lambda h: fields.get(h, (h, None))[1]
        name = given(cell("Player"))
        if name:
            last[player] = " ".join(name.split())
            names[player] += [last[player]] * (last[player] not in names[player])
        team = given(cell("Squad"))
        teams[player] += [team] * (team is not None and team not in teams[player])
        minutes[player][r.season] += read_number(cell("Min")) or 0
        goals[player] += read_number(cell("Gls")) or 0
    bearers = defaultdict(set)
    for player, own in names.items():
        for name in own:
            bearers[name.lower()].add(player)
    got = {r.player_id: r for r in history.player_careers(read_table(spark, sf0001, "stat_lines")).collect()}
    assert got.keys() == minutes.keys()
    for player, r in got.items():
        seasons = minutes[player]
        assert (r.player, r.names, r.teams) == (last.get(player), names[player], teams[player])
        assert (r.first_season, r.last_season, r.seasons) == (min(seasons), max(seasons), len(seasons))
        assert (r.minutes, r.goals) == (sum(seasons.values()), goals[player])
        assert r.peak_season == min(seasons, key=lambda s: (-seasons[s], s))
        assert r.namesakes == sorted(set().union(*(bearers[n.lower()] for n in names[player])) - {player})


def test_namesakes_ignore_case_and_players_without_name_stay(spark):
    # Made-up lines.
    schema = "line_id long, competition_id int, season string, source string, row_ord int, href string, headers array<string>, cells array<string>"
    head = ["Player", "Squad", "Min"]
    rows = [
        (1, 1, "2020-2021", "stats", 0, "/players/a/x", head, ["Ann  Lee", "Red", "1,000"]),
        (2, 1, "2020-2021", "stats", 1, "/players/b/x", head, ["ANN LEE", "N/a", "junk"]),
        (3, 1, "2020-2021", "stats", 2, "/players/c/x", head, ["", "", ""]),
    ]
    got = {r.player_id: r for r in history.player_careers(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert (got["a"].player, got["a"].minutes, got["a"].namesakes) == ("Ann Lee", 1000.0, ["b"])
    assert (got["b"].teams, got["b"].minutes, got["b"].namesakes) == ([], 0.0, ["a"])
    assert (got["c"].player, got["c"].names, got["c"].namesakes) == (None, [], [])


def test_spells_follow_returns_and_keep_unreadable_values(spark):
    # Made-up listings.
    day = lambda n: datetime(2024, 1, n)
    rows = [
        (1, "Ann Lee", "Red", "€1M", day(1)),
        (2, "lee  ANN", " Red ", "junk", day(2)),
        (2, "lee  ANN", " Red ", "junk", day(2)),
        (3, "Ann Lee", "Blue", None, day(3)),
        (4, "Ann Lee", "Red", "€3M", day(4)),
        (5, "Ann Lee", "Red", "€4M", day(4)),
        (6, "Ann Lee", " ", "€9M", day(5)),
        (7, None, "Red", "€9M", day(5)),
        (8, "Bo", "Blue", "€2K", day(1)),
    ]
    df = spark.createDataFrame(rows, "listing_id long, name string, club string, value string, listed_at timestamp").repartition(3)
    got = sorted(map(tuple, history.club_spells(df, parse_money(F.col("value"))).collect()))
    assert got == [
        ("ann lee", 1, "Red", None, day(1), day(2), 2, 1e6, 1e6),
        ("ann lee", 2, "Blue", "Red", day(3), day(3), 1, None, None),
        ("ann lee", 3, "Red", "Blue", day(4), day(4), 2, 3e6, 4e6),
        ("bo", 1, "Blue", None, day(1), day(1), 1, 2e3, 2e3),
    ]
    assert history.club_spells(df.limit(0), parse_money(F.col("value"))).count() == 0


def test_spells_of_one_player_over_many_partitions(spark):
    # Made-up listings: the club changes after every seventh listing.
    df = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS listing_id", "'Ann Lee' AS name", "concat('Club ', id div 7 % 2) AS club", "'€1M' AS value", "timestamp_seconds(id) AS listed_at"
    )
    got = history.club_spells(df, parse_money(F.col("value"))).orderBy("spell").collect()
    assert [r.spell for r in got] == list(range(1, 573))
    assert [r.listings for r in got] == [7] * 571 + [3]
    assert all(r.club == f"Club {(r.spell - 1) % 2}" for r in got)


def test_progress_compares_neighbouring_seasons(spark):
    # Made-up season rows.
    schema = "competition_id int, season string, player_id string, player string, minutes long, stats map<string,double>"
    rows = [
        (1, "2019-2020", "a", "Ann", 900, {"stats:Gls": 10.0, "stats:Gls#2": 1.0, "keepers:#OPA/90": 2.0, "stats:xG": None}),
        (1, "2020-2021", "a", "Ann", 450, {"stats:Gls": 10.0, "stats:Gls#2": 1.0, "keepers:#OPA/90": 2.5, "stats:xG": 1.0, "misc:Fls": 1.0}),
        (1, "2022-2023", "a", "Ann", 450, {"stats:Gls": 1.0}),
        (2, "2021-2022", "a", "Ann", 450, {"stats:Gls": 1.0}),
        (1, "2021", "a", "Ann", 450, {"stats:Gls": 1.0}),
    ]
    got = history.season_progress(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [
        (1, "2020-2021", "a", "Ann", "2019-2020", 450, 900, {"stats:Gls": 1.0, "stats:Gls#2": 0.1, "keepers:#OPA/90": 0.5})
    ]


def test_team_statistics_equal_a_plain_count(spark, sf0001):
    regular = {(r.competition_id, r.season, r.player_id) for r in rollup.season_players(read_table(spark, sf0001, "stat_lines")).collect()}
    cells = defaultdict(list)
    for r, player, fields in plain_lines(spark, sf0001):
        if (r.competition_id, r.season, player) in regular:
            team = given(fields.get("Squad", ("", None))[1])
            for name, (header, text) in fields.items():
                if header not in IDENTITY and header.strip():
                    for scope in {None, team}:
                        cells[r.competition_id, r.season, f"{r.source}:{name}", header, scope, player].append(read_number(text))
    values = defaultdict(list)
    for (c, s, name, header, team, _), found in cells.items():
        found = [v for v in found if v is not None]
        averaged = "%" in header or "/" in header or header.endswith("90") or header == "Dist"
        if found or not averaged:
            values[c, s, name, team].append(statistics.fmean(found) if averaged else sum(found))
    got = {(r.competition_id, r.season, r.statistic, r.team): r for r in team_statistics(read_table(spark, sf0001, "stat_lines")).collect()}
    assert got.keys() == values.keys()
    teams = defaultdict(list)
    for key, r in got.items():
        own = values[key]
        assert r.players == len(own)
        assert (r.median, r.mean, r.stddev) == pytest.approx((statistics.median(own), statistics.fmean(own), statistics.pstdev(own)), abs=1e-6)
        if r.team is None:
            assert r["rank"] is None
        else:
            teams[key[:3]].append((-round(r.mean, 6), r.team, r["rank"]))
    assert all([rank for *_, rank in sorted(t)] == list(range(1, len(t) + 1)) for t in teams.values())


def test_changes_between_fetches(spark):
    # Made-up parsed pages: three fetches of one table, the second with a correction.
    schema = (
        "page_id long, competition_id int, season string, source string, fetched_at timestamp, has_table string, "
        "row_ord int, headers array<string>, cells array<string>, player_id string"
    )
    head = ["Rk", "Player", "Gls", "Gls", ""]

    def page(page_id, day, *rows):
        place = (page_id, 1, "2020-2021", "stats", datetime(2024, 1, day))
        yield (*place, "yes", None, None, None, None)
        for n, (player, *cells) in enumerate(rows):
            yield (*place, "row", n, head, cells, player)

    rows = [
        *page(9, 1, ("a", "1", "Ann", "3", "0.5", "x"), ("a", "2", "Ann", "1", "0.1", "x"), ("b", "3", "Bo", "0", "0", "x"), (None, "4", "Team", "4", "1", "x")),
        *page(5, 2, ("a", "2", "Ann", "3", "0.6", "y"), ("a", "1", "Ann", "1", "0.1", "y"), ("c", "3", "Cy", "2")),
        *page(7, 3, ("c", "1", "Cy", "2")),
    ]
    got = {(r.page_id, r.player_id, r.nth): r for r in history.table_changes(spark.createDataFrame(rows, schema)).collect()}
    ann, bo, cy = got.pop((5, "a", 1)), got.pop((5, "b", 1)), got.pop((5, "c", 1))
    assert (ann.previous_page_id, ann.change, ann.before, ann.after) == (9, "changed", {"Gls#2": "0.5"}, {"Gls#2": "0.6"})
    assert (bo.change, bo.before, bo.after) == ("removed", {"Player": "Bo", "Gls": "0", "Gls#2": "0"}, None)
    assert (cy.change, cy.before, cy.after) == ("added", None, {"Player": "Cy", "Gls": "2"})
    assert {k: r.change for k, r in got.items()} == {(7, "a", 1): "removed", (7, "a", 2): "removed"}


def test_values_come_from_the_latest_usable_listing_page(spark):
    # Made-up pages.
    def stat_page(*rows):
        head = "".join(f"<th>{h}</th>" for h in ("Player", "Nation", "Squad", "Pos", "Age", "Min"))
        body = "".join("<tr>" + "".join(f"<td data-stat='player'>{c}</td>" for c in row) + "</tr>" for row in rows)
        return f"<table id='stats_stats_1'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"

    def listing(*records):
        row = "<tr><td class='td-player'><div class='text'><a title='{}'>x</a></div></td><td class='text-center'><span class='player-tag'>{}</span></td></tr>"
        return f"<table><tbody id='player-table-body'>{''.join(row.format(*r) for r in records)}</tbody></table>"

    day = lambda n: datetime(2024, 1, n)
    html = stat_page(("Ann Lee", "eng ENG", "Red", "", "27-045", "1,000"), ("Ann Lee", "x", "x", "x", "x", "2,000"), ("Bo Ray", "", "Red", "MF", "20", "901"), ("Cy Fox", "", "Red", "MF", "20", "900"))
    stats = spark.createDataFrame(
        [(1, "u", 1, "2020-2021", "stats", day(1), 200, html)],
        "page_id long, url string, competition_id int, season string, source string, fetched_at timestamp, http_status int, html string",
    )
    listings = spark.createDataFrame(
        [
            (1, "p1", 1, day(1), 200, listing(("Lee Ann", "€1M"))),
            (2, "p1", 1, day(2), 200, listing(("Lee Ann", "€2M"), ("ann lee", "€3M"))),
            (3, "p1", 1, day(3), 200, listing(("Lee Ann", " "))),
            (4, "p2", 2, day(9), 200, listing(("Ann Lee", "€4M"))),
        ],
        "page_id long, url string, page_no int, fetched_at timestamp, http_status int, html string",
    )
    got = sorted(tuple(r)[2:] for r in valued_players(stats, listings).collect())
    assert got == [("Ann Lee", "eng ENG", "Red", None, "27-045", "€2M"), ("Bo Ray", None, "Red", "MF", "20", None)]
