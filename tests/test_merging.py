"""Merging sources by name, rejected lines and leaderboard texts against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

from tallyframe.operators import lines as line_ops
from tallyframe.operators.merging import merge_sources
from tallyframe.plans.football import SOURCES
from tallyframe.sources.tables import read_table

LINES = "line_id long, competition_id int, season string, source string, row_ord int, href string, headers array<string>, cells array<string>"
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def plain_merge(rows):
    firsts = {}
    for r in sorted({r.line_id: r for r in rows}.values(), key=lambda r: (r.row_ord, r.line_id)):
        if len(r.headers) != len(r.cells) or "Player" not in r.headers:
            continue
        player = (r.cells[r.headers.index("Player")] or "").strip()
        if player in ("", "Player"):
            continue
        name = re.sub(r"[^\w\s]", "", player)
        columns, seen = {}, defaultdict(int)
        for h, c in zip(r.headers, r.cells):
            seen[h] += 1
            if h not in ("Rk", "Player", "Matches") and h.strip():
                value = (c or "").strip()
                columns[h if seen[h] == 1 else f"{h}_{seen[h]}"] = None if value in ("", "N/a") else value
        firsts.setdefault((r.competition_id, r.season, r.source, name), columns)

    def regular(columns):
        minutes = (columns.get("Min") or "").replace(",", "")
        return bool(NUMBER.fullmatch(minutes)) and float(minutes) > 90

    base = {(c, s, n) for (c, s, source, n), columns in firsts.items() if source == "stats" and regular(columns)}
    sources, columns_of = defaultdict(dict), defaultdict(set)
    for source in SOURCES:
        for (c, s, own, n), columns in firsts.items():
            if own == source:
                columns_of[c, s] |= set(columns)
                for column, value in columns.items():
                    if value is not None and (c, s, n) in base:
                        sources[c, s].setdefault(column, source)
    merged = {}
    for c, s, n in base:
        values = {col: firsts.get((c, s, source, n), {}).get(col) for col, source in sources[c, s].items()}
        merged[c, s, n] = (values, sources[c, s])
    return merged, {(*group, col) for group, cols in columns_of.items() for col in cols if col not in sources[group]}


def test_merge_equals_a_plain_merge(spark, sf0001):
    stored = read_table(spark, sf0001, "stat_lines")
    # Made-up lines: a column that nobody fills, and one that only a player without minutes fills.
    extra = [
        (-1, 99, "s", "stats", 0, None, ["Player", "Min", "Gls", "Gls", "Void"], ["A-b", "1,000", "1", "", "N/a"]),
        (-2, 99, "s", "misc", 0, None, ["Player", "Gls", "Gls", "Own"], ["Ab", "7", "8", ""]),
        (-3, 99, "s", "misc", 1, None, ["Player", "Gls", "Own"], ["Other", "7", "5"]),
    ]
    rows = stored.select(*spark.createDataFrame(extra, LINES).columns).unionByName(spark.createDataFrame(extra, LINES))
    merged = merge_sources(rows, SOURCES)
    expected, unsupplied = plain_merge(rows.collect())
    found = {(r.competition_id, r.season, r.name): (r.values_, r.sources) for r in merged.players.withColumnRenamed("values", "values_").collect()}
    assert found == expected and len(found) > 100
    assert found[99, "s", "Ab"][0] == {"Min": "1,000", "Gls": "1", "Gls_2": "8"}
    assert {tuple(r) for r in merged.unsupplied.collect()} == unsupplied
    assert {(99, "s", "Void"), (99, "s", "Own")} <= unsupplied
    assert merge_sources(rows.limit(0), SOURCES).players.count() == 0


def test_every_line_is_accepted_or_rejected_once(spark, sf0001):
    stored = read_table(spark, sf0001, "stat_lines")
    rejected = line_ops.rejected_lines(stored).collect()
    accepted = [r.line_id for r in line_ops.data_lines(stored).select("line_id").collect()]
    ids = [r.line_id for r in rejected]
    assert sorted(ids + accepted) == sorted(r.line_id for r in stored.select("line_id").distinct().collect())
    for r in rejected:
        at = r.headers.index("Player") if "Player" in r.headers else len(r.cells)
        header = at < len(r.cells) and (r.cells[at] or "").strip() == "Player"
        assert r.reason == ("header row" if header else "cell count" if len(r.cells) != len(r.headers) else "no player link")
    assert {r.reason for r in rejected} == {"header row", "cell count", "no player link"}
