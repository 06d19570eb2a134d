"""The football configuration: statistic sources, expected headers and roll-up rules.

The operators are generic over header names; these constants bind them to
the statistic tables of one league season.
"""

from __future__ import annotations

# Statistic tables per competition season, in crawl order.
SOURCES = ("stats", "keepers", "shooting", "passing", "gca", "defense", "possession", "misc")

# Headers every source table must carry, and the extra one of the general table.
EXPECTED_HEADERS = {s: ("Player", "Squad", "Matches") + (("Min",) if s == "stats" else ()) for s in SOURCES}

# Identity and playing-time fields of the general table: (output, header, occurrence).
GENERAL_FIELDS = (
    ("player", "Player", 1),
    ("squad", "Squad", 1),
    ("pos", "Pos", 1),
    ("minutes_text", "Min", 1),
    ("goals_text", "Gls", 1),
    ("goals_per90_text", "Gls", 2),
    ("xg_per90_text", "xG", 2),
)

# General-table roll-up: summed counts and averaged per-90 rates.
GENERAL_SUMS = (("matches", "MP", 1), ("minutes", "Min", 1), ("goals", "Gls", 1), ("xg", "xG", 1))
GENERAL_MEANS = (("gls_per90", "Gls", 2), ("xg_per90", "xG", 2))

# One headline statistic per source, rolled up and attached to the general table:
# (output, source, header, occurrence, rule).
SOURCE_ROLLUPS = (
    ("minutes", "stats", "Min", 1, "sum"),
    ("save_pct", "keepers", "Save%", 1, "mean"),
    ("sot_pct", "shooting", "SoT%", 1, "mean"),
    ("passes_cmp", "passing", "Cmp", 1, "sum"),
    ("tackles", "defense", "Tkl", 1, "sum"),
    ("touches", "possession", "Touches", 1, "sum"),
    ("sca", "gca", "SCA", 1, "sum"),
    ("recoveries", "misc", "Recov", 1, "sum"),
)

# Identity fields taken as the first non-missing value: (output, header).
IDENTITY_FIELDS = (("nation", "Nation"), ("position", "Pos"), ("born", "Born"))

# Interceptions appear in two tables; the defensive one is preferred.
INTERCEPTION_SOURCES = ("defense", "misc")
